"""Secrets in documents, told apart from widely copied examples by who owns the copies.

Candidate values are hashed and counted over the corpus by distinct owners and repositories. A
value that several owners carry is a copied example from a manual or a licence; one that belongs to
few owners and isn't a placeholder looks like a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.common import read_table, saved
from shopmetrics.llm.spans import listed, matches, overlaps

# Kinds in the order in which spans with the same start are listed.
ASSIGN = "(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "(?<![0-9a-f])[0-9a-f]{32,}"
# Long runs of letters and digits outside the other kinds; reported only if they look live.
BARE = "(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}"
KINDS = ("assign", "access", "hex", "bare")

FOUND_TYPE = "array<struct<start:bigint,kind_no:int,end:bigint,kind:string,value_hash:bigint,placeholder:boolean>>"


def _tagged(spans: Column, kind_no: int) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(kind_no).alias("kind_no"), s["end"].alias("end"),
        F.lit(KINDS[kind_no]).alias("kind"), F.xxhash64(s["value"]).alias("value_hash"),
        (F.size(F.array_distinct(F.split(s["value"], ""))) < 6).alias("placeholder")))


def candidates(text: Column) -> Column:
    """Candidate spans of a whole text, ordered by start and kind; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    assign = F.filter(matches(text, ASSIGN, 2), lambda s: F.length(s["value"]) >= 8)
    mixed = F.filter(matches(text, BARE), lambda s: (
        s["value"].rlike("[0-9]") & s["value"].rlike("[A-Z]") & s["value"].rlike("[a-z]")))
    by_kind = [assign, matches(text, ACCESS), matches(text, HEX), mixed]
    tagged = [_tagged(spans, no) for no, spans in enumerate(by_kind)]
    return F.sort_array(F.concat(*tagged)).cast(FOUND_TYPE)


def ownership(found: DataFrame) -> DataFrame:
    """Distinct owners and repositories per value_hash, for rows of (owner, repository, found)."""
    held = found.select("owner", "repository", F.explode("found.value_hash").alias("value_hash")).distinct()
    return held.groupBy("value_hash", "owner").agg(F.count("*").alias("repositories")).groupBy("value_hash").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def judged_spans(found: DataFrame, copied_owners: int = 3, copied_repositories: int = 4) -> DataFrame:
    """Per row with candidates: row and spans with a flag ``live``, for rows of (row, owner,
    repository, found). Bare runs stay only if they are live and overlap no other kind."""
    copied = (F.col("owners") >= copied_owners) & (F.col("repositories") >= copied_repositories)
    values = saved(ownership(found).select("value_hash", copied.alias("copied")))
    spans = found.select("row", F.explode("found").alias("span")).select(
        "row", "span", F.col("span.value_hash").alias("value_hash")).join(values, "value_hash")
    flagged = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "span.start", "span.kind_no", "span.end", "span.kind",
        (~F.col("copied") & ~F.col("span.placeholder")).alias("live")))).alias("spans"))
    named = F.filter("spans", lambda s: s["kind"] != "bare")
    return flagged.select("row", "spans", named.alias("named")).select("row", F.filter("spans", lambda s: (
        s["kind"] != "bare") | s["live"] & ~overlaps(s, F.col("named"))).alias("spans"))


def _scanned(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    text = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    return docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"),
                       text(owner).alias("owner"), text(repository).alias("repository"),
                       candidates(F.col("text")).alias("found"))


def secret_spans(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Secret spans of every document row: doc_id and spans (start, kind_no, end, kind, live).

    Null texts have no spans; null owners and repositories count as one unnamed owner or repository.
    Repeated rows are reported one by one, and count once towards ownership.
    """
    found = saved(_scanned(docs, owner, repository).select("row", F.col("doc.doc_id").alias("doc_id"), "owner",
                                                           "repository", "found"))
    some = found.filter(F.size("found") > 0)
    none = found.filter(F.size("found") == 0)
    spans = judged_spans(some)
    empty = F.array().cast(spans.schema["spans"].dataType)
    return some.select("row", "doc_id").join(spans, "row").select("doc_id", "spans").union(
        none.select("doc_id", empty.alias("spans")))


def redact_secrets(docs: DataFrame, owner: Column, repository: Column, mark: str = "<secret>") -> DataFrame:
    """The same rows and columns, with live-looking secrets in ``text`` replaced by ``mark``. Copied
    examples stay. Overlapping spans are replaced together."""
    scanned = saved(_scanned(docs, owner, repository))
    some = scanned.filter(F.size("found") > 0)
    text = F.col("doc.text")
    done = F.aggregate(
        F.filter("spans", lambda s: s["live"]),
        F.struct(F.lit(0).cast("bigint").alias("end"), F.lit("").alias("text")),
        lambda so_far, s: F.when(s["start"] >= so_far["end"], F.struct(
            s["end"].alias("end"), F.concat(so_far["text"], F.substring(
                text, (so_far["end"] + 1).cast("int"), (s["start"] - so_far["end"]).cast("int")),
                F.lit(mark)).alias("text"))).otherwise(F.struct(
                    F.greatest(s["end"], so_far["end"]).alias("end"), so_far["text"].alias("text"))),
        lambda so_far: F.concat(so_far["text"], F.substring(
            text, (so_far["end"] + 1).cast("int"), F.length(text))))
    redacted = some.select("row", "doc").join(judged_spans(some.drop("doc")), "row").select(
        F.col("doc").withField("text", done).alias("doc"))
    return scanned.filter(F.size("found") == 0).select("doc").union(redacted).select("doc.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document. The source owns a document; its part in one language is a repository."""
    found = secret_spans(read_table(spark, data_dir, "documents"), F.col("source"), F.concat_ws("/", "source", "lang"))
    base = F.filter("spans", lambda s: s["kind"] != "bare")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in KINDS[:3]], F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("bigint").alias("n_live"))
