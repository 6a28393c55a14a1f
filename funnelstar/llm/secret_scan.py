"""Credentials in documents: long mixed tokens and named values, judged by a random forest.

Any run of 16 or more key characters with letters and digits is a finding, and so is
any shorter value given to a credential's name, as in `password = ...`. Most kinds of
text also hold harmless ones (checksums, paths, identifiers, placeholders), so a
forest trained on labelled findings decides by length, changes between kinds of
characters, how much of it dictionary words cover, whether it is part of a path,
and the words next to it. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelstar.llm.saved import saved, small
from funnelstar.llm.secret_examples import labelled_findings
from funnelstar.llm.words import identified

LEAST_LENGTH = 16
LEAST_VALUE = 6
FINDING = r"[A-Za-z0-9_+/-]{16,}={0,2}"
BLANKS = r"[\x20\x09-\x0D]+"
TREES, DEPTH, SEED = 30, 7, 11
THRESHOLD = 0.5
MASK = "[SECRET]"

#: Words that harmless identifiers, paths and placeholders are made of.
DICTIONARY = """
account address admin api app archive article asset backup block book branch build button cache call case change check
class client code color column common component config content control core count create custom data date default delete
demo detail device document domain download edit element email error event example export feature field file filter folder
form format function get group handler header help here history home html http image import index info input item java json
key label language layout level library link list local log main manager map menu message method model module name network
node number object option order package page panel parent password path place plan player post process product profile
project public query range record release report request resource response result role root rule sample save script search
section server service session set setting size source spec src start state static status step style system table tag task
template test text time title token tool track type update upload url user value version video view web widget window www your
""".split()
CREDENTIAL_NAMES = r"(?i)token|secret|api.?key|access.?key|private.?key|passw|auth|bearer|credential"
#: The last word of a text is a short value given to a credential's name.
NAMED_VALUE = r"""(?i)(?:token|secret|api.?key|access.?key|private.?key|passw\w*|pwd|credentials?)["']?\s*[=:]\s*["']?([^\s"'=:,;()<>]{6,15})["',;.)]*$"""
HASH_NAMES = r"(?i)commit|sha\d*|md5|checksum|revision|etag|digest|uuid|guid|hash|merged|build"

FEATURES = ["length", "changes", "kinds", "digits", "covered", "slashes", "separators", "distinct", "credential", "hash"]


def findings(texts: DataFrame) -> DataFrame:
    """Columns id, version, at (word number), before, found, after for the texts of `identified`.

    A name that is given a value in the same word, as in `name=value`, belongs to `before`.
    """
    words = texts.select("id", "version", F.split("text", BLANKS).alias("words"))

    def beside(at: Column, *steps: int) -> Column:
        return F.concat_ws(" ", *[F.get("words", at + step) for step in steps])

    def may_hold_one(at: Column) -> Column:
        word, named = F.get("words", at), beside(at, -2, -1, 0)
        mixed = (F.length(word) >= LEAST_LENGTH) & word.rlike("[0-9]") & word.rlike(FINDING)
        return (F.length(word) >= LEAST_VALUE) & (mixed | (named.rlike("[=:]") & named.rlike(NAMED_VALUE)))

    at = F.col("at")
    # Places are chosen before the explode, so that no row is made for the other words of a long text.
    places = words.select("id", "version", "words", F.explode(F.filter(F.transform("words", lambda _, i: i), may_hold_one)).alias("at"))
    long = F.filter(F.regexp_extract_all("word", F.lit(f"({FINDING})"), 1), lambda x: x.rlike("[0-9]") & x.rlike("[A-Za-z]"))
    value = F.regexp_extract(F.concat_ws(" ", "near", "word"), NAMED_VALUE, 1)
    return (
        places.select("id", "version", "at", beside(at, -2, -1).alias("near"), F.get("words", at).alias("word"), beside(at, 1).alias("after"))
        .withColumn("found", F.when(F.size(long) > 0, long).when(value != "", F.array(value)))
        .select("id", "version", "at", "near", "word", "after", F.explode("found").alias("found"))
        .select("id", "version", "at", F.concat_ws(" ", "near", F.expr("substring_index(word, found, 1)")).alias("before"), "found", "after")
    )


def described(found: DataFrame) -> DataFrame:
    """Add the features of each finding."""
    text = F.col("found")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0")
    share = lambda pattern: F.length(F.regexp_replace(text, pattern, "")) / F.length(text)
    columns = {
        "length": F.length(text),
        "changes": F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) / F.length(text),
        "kinds": F.size(F.array_distinct(F.split(kinds, ""))),
        "digits": 1 - share("[0-9]"),
        "covered": 1 - share(f"(?i){'|'.join(sorted(DICTIONARY, key=len, reverse=True))}"),
        "slashes": F.length(F.regexp_replace(text, "[^/]", "")) + F.col("before").rlike("/$").cast("int"),
        "separators": F.length(F.regexp_replace(text, "[^_-]", "")),
        "distinct": F.size(F.array_distinct(F.split(text, ""))) / F.length(text),
        "credential": F.concat_ws(" ", "before", "after").rlike(CREDENTIAL_NAMES).cast("int"),
        "hash": F.concat_ws(" ", "before", "after").rlike(HASH_NAMES).cast("int"),
    }
    return found.withColumns({name: column.cast("double") for name, column in columns.items()})


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the forest to findings (before, found, after, secret); rows with a null are left out."""
    rows = described(labelled.dropna(subset=["before", "found", "after", "secret"])).withColumn("label", F.col("secret").cast("double"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, subsamplingRate=0.7, probabilityCol="chances")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def judged(found: DataFrame, model: PipelineModel) -> DataFrame:
    """Add to each finding its score and whether it is a secret; columns of these names are replaced."""
    found = found.drop("score", "secret")
    scored = model.transform(described(found)).withColumn("score", F.get(vector_to_array("chances"), F.lit(1)))
    return scored.select(*found.columns, "score", (F.col("score") >= THRESHOLD).alias("secret"))


def masked(text: Column, secrets: Column) -> Column:
    """The text with each of the secrets replaced, longer ones first."""
    longest_first = F.array_sort(secrets, lambda a, b: F.length(b) - F.length(a))
    return F.aggregate(longest_first, text, lambda kept, secret: F.replace(kept, secret, F.lit(MASK)))


def mask_secrets(docs: DataFrame, model: PipelineModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with all secrets in their text replaced; other texts and all other columns stay as they are."""
    texts = identified(docs.select(F.col(key), F.col(text).alias("text")), key)
    secrets = saved(
        judged(findings(texts), model).where("secret").groupBy("id", "version").agg(F.collect_set("found").alias("__secrets"))
        .select(F.col("id").alias("__id"), F.col("version").alias("__version"), "__secrets"),
        "secrets",
    )
    same = F.col(key).cast("long").eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__version"))
    clean = F.when(F.col("__secrets").isNull(), F.col(text)).otherwise(masked(F.col(text), F.col("__secrets")))
    return docs.join(small(secrets), same, "left").withColumn(text, clean).drop("__id", "__version", "__secrets")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every finding in the documents with its verdict; the token itself is given as a digest only."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = judged(findings(identified(docs, "doc_id")), train(labelled_findings(spark)))
    return found.select(
        F.col("id").alias("doc_id"), F.col("at").alias("word"), F.length("found").alias("length"),
        F.sha2("found", 256).alias("found_sha256"), "score", "secret",
    )
