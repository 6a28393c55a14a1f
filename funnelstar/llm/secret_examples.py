"""Labelled findings to train the secret filter on.

All of them are invented: random characters in the shape of credentials, and
look-alikes such as checksums, paths, identifiers and placeholders, each among
words it would typically stand with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BEFORE_SECRETS = ["token =", "secret:", "api_key =", "password =", "access key", "authorization: bearer", "credentials", "the", "und", ""]
BEFORE_HASHES = ["commit", "sha256:", "checksum", "revision", "md5 of", "etag:", "digest", "merged in", "build id", "uuid"]
BEFORE_OTHERS = ["the", "see", "in", "call", "file", "import", "la", "der", "open", "module"]
AFTER = ["and", "the", "for", "", "in", "de", "on", "with", "und", "to"]
PLACEHOLDERS = ["your_api_key_here_1", "xxxxxxxxxxxxxxxx1", "1234567890abcdef", "changeme_changeme1", "0000000000000000a", "example_token_123"]
NAMES = ["password =", "secret:", "token =", "passwd:", "api_key =", 'export PASSWORD=', "pwd =", "credentials:"]
PLAIN_VALUES = ["required", "optional", "changeme", "string", "example", "your_password", "password", "forgotten", "username", "settings",
                "invalid", "expired", "<hidden>", "********", "xxxxxxxx", "disabled", "stored", "missing"]
PASSWORD_WORDS = ["summer", "dragon", "monkey", "sunshine", "shadow", "master", "tiger", "winter", "falcon", "purple", "coffee", "silver"]
PARTS = ["user", "config", "module", "test", "order", "report", "main", "index", "data", "image", "client", "service"]


def _pick(choices: list[str], salt: int) -> Column:
    return F.get(F.array(*map(F.lit, choices)), F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(choices))).cast("int"))


def _random(salt: int) -> Column:
    """43 random letters and digits of either case."""
    return F.regexp_replace(F.base64(F.unhex(F.sha2(F.concat_ws(":", "id", F.lit(salt)), 256))), "[+/=]", "k")


def labelled_findings(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Findings (before, found, after, secret): half of them credentials, half look-alikes."""
    hexadecimal = F.sha1(F.concat(F.lit("h"), F.col("id").cast("string")))
    camel = F.concat(_pick(PARTS, 1), F.initcap(_pick(PARTS, 2)), F.initcap(_pick(PARTS, 3)), F.initcap(_pick(PARTS, 4)))
    number = F.pmod(F.xxhash64("id"), F.lit(100)).cast("string")
    kinds = [
        (True, hexadecimal, BEFORE_SECRETS),
        (False, hexadecimal, BEFORE_HASHES),
        (True, F.substring(_random(1), 1, 40), BEFORE_SECRETS),
        (False, F.concat_ws("/", _pick(PARTS, 5), _pick(PARTS, 6), _pick(PARTS, 7), F.concat(_pick(PARTS, 8), number)), BEFORE_OTHERS),
        (True, F.concat(F.lit("AKIA"), F.upper(F.substring(_random(2), 1, 16))), BEFORE_SECRETS),
        (False, F.concat(camel, number), BEFORE_OTHERS),
        (True, F.concat(_pick(["ghp_", "sk_live_", "xoxb-", "glpat-"], 9), F.substring(_random(3), 1, 32)), BEFORE_SECRETS),
        (False, _pick(PLACEHOLDERS, 10), BEFORE_SECRETS),
        (True, F.substring(hexadecimal, 1, 32), BEFORE_SECRETS[:7]),
        (False, F.regexp_replace(F.substring(hexadecimal, 1, 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), BEFORE_HASHES),
        (True, F.substring(_random(4), 1, 10), NAMES),
        (False, _pick(PLAIN_VALUES, 13), NAMES),
        (True, F.concat(_pick(PASSWORD_WORDS, 14), number), NAMES),
        (False, hexadecimal, ["commit=", "git commit", "sha256=", "revision=", "checksum="]),
    ]
    kind = F.pmod(F.col("id"), F.lit(len(kinds))).cast("int")
    row = F.array(*[
        F.struct(_pick(before, 11).alias("before"), found.alias("found"), _pick(AFTER, 12).alias("after"), F.lit(secret).alias("secret"))
        for secret, found, before in kinds
    ])
    return spark.range(0, rows, 1, 4).select(F.get(row, kind).alias("row")).select("row.*")
