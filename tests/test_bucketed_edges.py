from tessera.plans import graph


def test_edges_are_stored_in_as_many_buckets_as_asked(spark, tmp_path):
    rows = [(i, None if i % 2 else i % 7) for i in range(200)]
    (tmp_path / "edges.tsv").write_text("".join(f"{u}\t{'' if f is None else f}\n" for u, f in rows))
    spark.sql("CREATE DATABASE IF NOT EXISTS edge_buckets")
    for buckets, expected in ((None, 1), (4, 4)):
        table = f"edge_buckets.edges_{expected}"
        stored = graph.load_follow_edges_tsv(spark, str(tmp_path / "edges.tsv"), table, str(tmp_path / f"out{expected}"), buckets)
        assert sorted(map(tuple, stored.collect()), key=str) == sorted(rows, key=str)
        described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
        assert described["Num Buckets"] == str(expected)
        assert len(list((tmp_path / f"out{expected}").glob("*.parquet"))) <= expected
    spark.sql("DROP DATABASE edge_buckets CASCADE")
