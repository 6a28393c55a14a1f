"""Personal data in documents: fixed formats first, then what stands in the same places.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their format. They are the seeds: the words around them become patterns, and a
pattern whose places mostly hold known identifiers earns trust. Other tokens with
digits in trusted places become known in turn, with a score, and can support
further patterns. The scores are computed with Spark over the graph of patterns
and tokens of the whole corpus, for a few rounds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelstar.llm.saved import saved
from funnelstar.llm.words import blocks, identified

KINDS = ["email", "ip", "card", "phone", "context"]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBERED_TOKEN = re.compile(r"(?<!\S)[^\s0-9]*[0-9]\S*")
LETTERS = re.compile(r"[^\W\d_]+")
EDGES = ".,;:!?()[]{}\"'<>"

#: A token may be an identifier if it has so many digits and characters.
LEAST_DIGITS, LEAST_LENGTH = 4, 5
CONTEXT_CHARS = 80
ROUNDS = 3
#: A pattern counts if it has been seen with so many different known identifiers and they make up this share.
LEAST_KNOWN, LEAST_TRUST = 5, 0.8

SPAN = "struct<kind:string,start:int,end:int>"
PLACE = "struct<token:string,start:int,end:int,known:boolean,patterns:array<string>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, located by their @ so that each character is read once."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def formatted(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the fixed formats, in code points."""
    spans = [("email", *span) for span in emails(text)]
    if DIGIT.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        cards = ((m.span(), only_digits(m[0])) for m in CARD.finditer(text) if m.end() - m.start() >= 16)
        spans += [("card", *span) for span, digits in cards if 16 <= len(digits) <= 19 and luhn(digits)]
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(only_digits(m[0])) <= 15]
    return spans


def patterns(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns of a place: the two words before it, and the words on both sides."""
    before = LETTERS.findall(text[max(start - CONTEXT_CHARS, 0) : start].lower())[-2:]
    after = LETTERS.findall(text[end : end + CONTEXT_CHARS].lower())[:1]
    found = [f"{before[0]} {before[1]} _"] if len(before) == 2 else []
    return [*found, f"{before[-1]} _ {after[0]}"] if before and after else found


def places(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Tokens that are or might be identifiers, with their patterns."""
    found = [(text[a:b].lower(), a, b, True) for _, a, b in spans]
    taken = sorted((a, b) for _, a, b in spans)
    for m in NUMBERED_TOKEN.finditer(text) if DIGIT.search(text) else ():
        token = m[0].strip(EDGES)
        start = m.start() + m[0].find(token)
        end = start + len(token)
        while taken and taken[0][1] <= start:
            taken.pop(0)
        if (not taken or taken[0][0] >= end) and len(token) >= LEAST_LENGTH and len(only_digits(token)) >= LEAST_DIGITS:
            found.append((token.lower(), start, end, False))
    return [
        {"token": token, "start": a, "end": b, "known": known, "patterns": patterns(text, a, b)} for token, a, b, known in found
    ]


def extract(texts: DataFrame) -> DataFrame:
    """Columns id, version, spans (fixed formats) and places of each text of `identified`."""
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    fields = [("token", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_()), ("patterns", pa.list_(pa.string()))]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = [t or "" for t in block.column("text").to_pylist()]
            spans = [formatted(t) for t in texts]
            columns = [
                pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in spans], kinds),
                pa.array([places(t, s) for t, s in zip(texts, spans)], pa.list_(pa.struct(fields))),
            ]
            yield pa.RecordBatch.from_arrays([block.column("id"), block.column("version"), *columns], ["id", "version", "spans", "places"])

    return texts.mapInArrow(find, f"id long, version long, spans array<{SPAN}>, places array<{PLACE}>")


def discovered(extracted: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Tokens of no fixed format that trusted patterns make identifiers: columns token and score."""
    place = extracted.select(F.explode("places").alias("place")).select("place.*")
    edges = saved(
        place.select("token", "known", F.explode("patterns").alias("pattern"))
        .groupBy("pattern", "token").agg(F.max("known").alias("known")),
        "pattern-graph",
    )
    scores = edges.where("false").select("token", F.lit(0.0).alias("score"))
    for _ in range(rounds):
        belief = F.when(F.col("known"), 1.0).otherwise(F.coalesce("score", F.lit(0.0)))
        trusted = (
            edges.join(scores, "token", "left").groupBy("pattern")
            .agg(F.count_if(belief >= LEAST_TRUST).alias("held"), F.avg(belief).alias("trust"))
            .where((F.col("held") >= LEAST_KNOWN) & (F.col("trust") >= LEAST_TRUST))
        )
        doubt = F.exp(F.sum(F.log1p(-F.least("trust", F.lit(0.999)))))
        scores = saved(
            edges.where("not known").join(trusted, "pattern").groupBy("token").agg((1 - doubt).alias("score")), "identifier-scores"
        )
    return scores.where(F.col("score") >= LEAST_TRUST)


def personal_data(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: id, version, base (spans of fixed formats) and spans (all), both in order.

    Spans are (kind rank, start, end) by the order of KINDS. Null and empty texts
    have none. Rows equal in key and text are one.
    """
    extracted = saved(extract(identified(docs, key)), "personal-data")
    one_each = extracted.dropDuplicates(["id", "version"])
    found = (
        one_each.select("id", "version", F.explode("places").alias("place")).where("not place.known")
        .select("id", "version", "place.token", F.struct(F.lit(len(KINDS)).alias("rank"), "place.start", "place.end").alias("span"))
        .join(discovered(extracted), "token").groupBy("id", "version").agg(F.collect_list("span").alias("added"))
        .withColumnsRenamed({"id": "found_id", "version": "found_version"})
    )
    ranked = F.transform("spans", lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).cast("int").alias("rank"), s["start"].alias("start"), s["end"].alias("end")
    ))
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version"))
    base = F.array_sort(ranked)
    return one_each.select("id", "version", base.alias("base")).join(found, same, "left").select(
        "id", "version", "base", F.array_sort(F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", "added"))).alias("spans")
    )


def listed(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    name = lambda s: F.get(F.array(*map(F.lit, KINDS)), s["rank"] - 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("base", lambda s: s["rank"] == KINDS.index(kind) + 1)).cast("long").alias(f"n_{kind}")
    return personal_data(docs).select(
        F.col("id").alias("doc_id"), *map(count, KINDS[:4]), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
