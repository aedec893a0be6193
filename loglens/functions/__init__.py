"""Column expressions shared by all jobs.  Everything here is a built-in Spark
expression, so it runs inside whole-stage code generation."""

from loglens.functions.hosts import (
    DELIMITER, NO_HOST_DIR, fields_of, host_of, normal_host, utf16_longer_than_one,
)
from loglens.functions.text import decode_utf8, strip_one_cr
from loglens.functions.tokens import tokens_of
from loglens.functions.glob import glob_to_regex, glob_matches
from loglens.functions.counts import parse_count
from loglens.functions.bloom import bloom_positions, bloom_size_for

__all__ = [
    "DELIMITER", "NO_HOST_DIR", "fields_of", "host_of", "normal_host",
    "utf16_longer_than_one", "decode_utf8", "strip_one_cr", "tokens_of",
    "glob_to_regex", "glob_matches", "parse_count", "bloom_positions", "bloom_size_for",
]
