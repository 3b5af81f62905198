"""Details of page text, toxic passages and secrets, on pages, words and keys made up for the tests."""

import base64
import time

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm.page_text import blocks
from tessera.llm.secret_scan import find_secrets, is_key
from tessera.llm.toxicity import ToxicityModel, find_passages
from tessera.llm.words import hash_words, text_buffer


@pytest.mark.parametrize(
    "page,text",
    [
        ('<p data-x="a > b" class="x">Body', "Body"), ("<p title='1>2' id=q>Body</p>", "Body"), ('<p title=5">Body</p>', "Body"), ("<p a = \"x\n>\" b>Body", "Body"),
        ('<svg viewBox="0>1"/>Body', "Body"), ('<script data-a=">">hidden</script>Body', "Body"), ("<svg/>Body<svg >hidden</svg>", "Body"), ("<p x=>Body", "Body"),
    ],
)
def test_markup_ends_where_its_tag_ends(page, text):
    assert [b[0] for b in blocks(page)] == [text]


def test_ancestors_of_open_and_closed_elements():
    page = '<div class="a b"><ul class=a><li>one<li>two</ul>three</section></div>four'
    assert [b[:2] for b in blocks(page)] == [
        ("one", ("div", ".a", ".b", "ul", "li")), ("two", ("div", ".a", ".b", "ul", "li")), ("three", ("div", ".a", ".b")), ("four", ()),
    ]


def test_malformed_pages_and_tokens_take_linear_time():
    start = time.process_time()
    assert len(list(blocks("<div>x" * 100_000))) == 100_000
    assert list(blocks("</i></b></div>" * 100_000)) == []
    assert find_secrets("eyJ" * 300_000) == []
    assert time.process_time() - start < 20


def test_a_toxic_passage_counts_each_time_it_stands():
    bad, common = ["vile%d" % i for i in range(8)], "usual"
    features = np.sort(hash_words(*text_buffer(pa.array([" ".join([*bad, common])])))[0])
    model = ToxicityModel(features, np.full(len(features), 2.0))
    filler = " ".join("word%d" % i for i in range(3000))
    passage = " ".join(bad)
    found = [x for _, x in find_passages(pa.array([f"{passage} {filler} {passage}", passage, f"{common} " * 5000, "", None]), model)]
    assert [(a, b) for _, a, b in found[0]] == [(0, 8), (3008, 3016)] and [(a, b) for _, a, b in found[1]] == [(0, 8)]
    assert found[0][0][0] == pytest.approx(found[0][1][0]) and max(s for s, _, _ in found[2]) <= 2.01
    assert found[3:] == [[], []]


def der(tag, *values):
    data = b"".join(values)
    size = bytes([len(data)]) if len(data) < 128 else bytes([0x82, *len(data).to_bytes(2, "big")])
    return bytes([tag]) + size + data


def test_only_private_keys_are_secret():
    number, version, name = der(2, b"\x55" * 33), der(2, b"\0"), der(0x30, der(6, b"\x2a\x03\x04"), b"\x05\0")
    private = [
        der(0x30, version, *[number] * 8), der(0x30, version, *[number] * 5), der(0x30, version, name, der(4, b"k" * 40)),
        der(0x30, der(2, b"\1"), der(4, b"k" * 32), der(0xA0, name), der(0xA1, b"p" * 30)),
    ]
    public = [der(0x30, name, der(3, b"\0" + b"p" * 64)), der(0x30, der(0x30, number, name), name, der(3, b"s" * 64)), der(0x30, number, der(2, b"\1\0\1")), der(0x30, version, number, number)]
    assert all(map(is_key, private)) and not any(map(is_key, public))
    for data in private + public:
        spans = [s for s in find_secrets("Key:\n" + base64.b64encode(data).decode() + "\n") if s[0] == "key"]
        assert len(spans) == (data in private)


def test_tokens_after_other_dotted_names():
    token = "eyJhbGciOiJIUzI1NiJ9.e30.c2ln"
    for before, after in [("", ""), ("host.name.", ""), ("x_", ".more.text"), ("eyJub.a.", "")]:
        text = f"see {before}{token}{after} end"
        at = text.index("eyJh")
        assert [s for s in find_secrets(text) if s[0] == "token"] == [("token", at, at + len(token))]
