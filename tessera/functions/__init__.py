"""Column expressions: ``fiscal`` (epoch-time fields of the feed), ``text``
(tokenisers and word tests), ``logs`` (log line classes), ``parsing``
(strict number parsers), ``segments`` (visit parsing and segment rules) and
``user_agents`` (browser, OS and device families)."""
