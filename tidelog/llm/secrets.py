"""Credentials in documents, judged by who else has them.

Patterns propose candidates.  The hash of each value is then counted over the
whole corpus, by distinct repositories and distinct owners: a value that many
owners hold, or a few in very many repositories, is a copied example; any other
looks live.
This goes for tokens of no known form as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.saved import saved

#: Known forms, in order: what to search for, the group that holds the value,
#: and the least length of that value.
KNOWN = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 18),
    "hex": (r"([0-9a-f]{16,})", 1, 16),
}
#: Long tokens that mix digits with letters of both cases.
OPAQUE = r"((?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/-]*[0-9])(?=[a-z0-9_+/-]*[A-Z])(?=[A-Z0-9_+/-]*[a-z])[A-Za-z0-9_+/-]{20,}={0,2})"
KINDS = [*KNOWN, "opaque"]
#: A value that this many owners hold is an example, and so is one in so many
#: repositories of several owners.  A single owner may use a live one everywhere.
COMMON_OWNERS, COMMON_REPOSITORIES = 5, 100
MASK = "[SECRET]"
#: Matches that are placed together.
RUN = 256


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """``start, kind, stop, value`` (its hash) of the pattern's matches.  Their
    places follow from the lengths of the matches and of what lies between."""
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    values = matches if group == 1 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    rows = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("gap"), matches.alias("match"), values.alias("value"))
    empty = F.array().cast("array<struct<start:int,kind:int,stop:int,value:bigint>>")

    def add(state: Column, row: Column) -> Column:
        start = state["at"] + F.length(row["gap"])
        stop = start + F.length(row["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), stop.alias("stop"), F.xxhash64(row["value"]).alias("value"))
        found = F.when(F.length(row["value"]) >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(stop.alias("at"), found.alias("found"))

    # A growing list is copied at each step, so matches are taken in runs: first
    # where each run begins, then the spans of each.
    runs = F.transform(F.sequence(F.lit(0), (F.size(matches) / RUN).cast("int")), lambda i: F.slice(rows, i * RUN + 1, RUN))
    size = lambda run: F.aggregate(run, F.lit(0), lambda n, row: n + F.length(row["gap"]) + F.length(row["match"]))
    begins = F.aggregate(
        runs, F.array(F.lit(0)), lambda found, run: F.concat(found, F.array(F.element_at(found, -1) + size(run))))
    found = F.flatten(F.zip_with(runs, F.slice(begins, 1, F.size(runs)), lambda run, at: F.aggregate(
        run, F.struct(at.alias("at"), empty.alias("found")), add, lambda state: state["found"])))
    return F.when(text.rlike(pattern), found).otherwise(empty)


def candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """``doc_id, digest, known, opaque`` with the spans of each row, and whose
    they are; ``digest`` tells the texts of a repeated ``doc_id`` apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = F.concat(*(_spans(F.col("body"), kind, *rule) for kind, rule in KNOWN.items()))
    narrow = docs.select("doc_id", F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"), text.alias("body"))
    found = narrow.select("doc_id", F.xxhash64("body").alias("digest"), "owner", "repository", known.alias("known"),
                          _spans(F.col("body"), "opaque", OPAQUE, 1, 20).alias("opaque"))
    apart = lambda o: ~F.exists("known", lambda k: (k["start"] < o["stop"]) & (o["start"] < k["stop"]))
    return saved(found.withColumn("opaque", F.filter("opaque", apart)))


def ownership(found: DataFrame) -> DataFrame:
    """``value, owners, repositories`` of every candidate in the corpus."""
    held = found.select("owner", "repository", F.explode(F.concat("known", "opaque")).alias("span"))
    each = held.groupBy(F.col("span.value").alias("value"), "owner", "repository").agg(F.count("*").alias("n"))
    by_owner = each.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def judged(found: DataFrame) -> DataFrame:
    """``of_id, of_digest, live, examples``: the spans of every row that has any."""
    each = found.select("doc_id", "digest", F.explode(F.concat("known", "opaque")).alias("span")).distinct()
    each = each.withColumn("value", F.col("span.value")).join(ownership(found), "value")
    common = (F.col("owners") >= COMMON_OWNERS) | (F.col("owners") > 1) & (F.col("repositories") >= COMMON_REPOSITORIES)
    return each.groupBy(F.col("doc_id").alias("of_id"), F.col("digest").alias("of_digest")).agg(
        F.sort_array(F.collect_list(F.when(~common, F.col("span")))).alias("live"),
        F.sort_array(F.collect_list(F.when(common, F.col("span")))).alias("examples"))


def _same_row() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("digest") == F.col("of_digest"))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def scan(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live,
    n_examples`` for each row.

    A span is written ``kind:start:end`` in characters.  ``base_sha256`` is the
    digest of the spans of known forms, ``spans`` has the opaque tokens as
    well.  A NULL text counts as empty and has none; a NULL owner or repository
    counts as one of its own; a repeated row repeats its result.
    """
    found = candidates(docs, owner, repository)
    verdicts = judged(found)
    out = found.join(verdicts, _same_row(), "left")
    none = F.filter("known", lambda _: F.lit(False))
    live, examples = F.coalesce("live", none), F.coalesce("examples", none)
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return out.select(
        "doc_id", *(count(kind) for kind in KNOWN), F.sha2(_written(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        _written(F.concat(live, examples)).alias("spans"), F.size(live).cast("long").alias("n_live"), F.size(examples).cast("long").alias("n_examples"))


def mask(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """``docs`` with live-looking credentials in ``text`` replaced by ``MASK``;
    examples, all other text and all other columns stay as they are."""
    verdicts = judged(candidates(docs, owner, repository)).where(F.size("live") > 0).drop("examples")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"))
    body = F.col("row.text")

    def cut(state: Column, span: Column) -> Column:
        gap = F.greatest(span["start"] - state["at"], F.lit(0))
        text = F.concat(state["out"], F.substring(body, state["at"] + 1, gap), F.when(span["start"] >= state["at"], MASK).otherwise(""))
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"), text.alias("out"))

    masked = F.aggregate("live", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                         lambda s: F.concat(s["out"], F.substring(body, s["at"] + 1, F.length(body))))
    text = F.when(F.col("live").isNotNull(), masked).otherwise(body)
    return rows.join(verdicts, _same_row(), "left").select(
        *(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def document_secrets(spark, sf_dir: str) -> DataFrame:
    """Credentials in all ``documents``; a source is an owner, a document a repository."""
    return scan(spark.read.parquet(f"{sf_dir}/documents.parquet"), "source", "doc_id")
