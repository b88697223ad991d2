"""Credentials in texts, and how widely each one is shared.

Patterns find candidates: assignments of a password, key or token, cloud access
keys, long hexadecimal strings, and other long strings that mix upper case, lower
case and digits. The corpus then tells them apart. A value that several owners hold
is an example that people copy; a value that only one owner holds, in few
repositories, looks live. The last pattern is broad, so its matches count only if
they look live and no other match covers them; the other matches always stay.

Values never leave the first pass: stored tables hold their digests only.

Odd rows: a null text is empty. All null owners are one owner, and so with
repositories. Ids may be null or repeat: every row is scanned alone and returned
once. An empty table gives an empty result. Other columns are ignored, whatever
their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kinds in the order in which spans with one start are listed: pattern, group of the value, its least length.
KINDS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "mixed": (
        r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}",
        0,
        20,
    ),
}
_BROAD = len(KINDS) - 1


@dataclass(frozen=True)
class OwnershipParams:
    """A value looks live if at most so many owners and repositories hold it and it has enough different characters."""

    most_owners: int = 1
    most_repositories: int = 20
    least_characters: int = 8


def _described(order: int, kind: str) -> Column:
    """The matches of one kind: the characters since the match before, its length, and what is needed of its value."""
    pattern, group, least = KINDS[kind]

    def match(found: Column, place: Column) -> Column:
        value = F.regexp_extract(found, pattern, group) if group else found
        return F.struct(
            F.lit(order).alias("kind"),
            place.alias("place"),
            F.char_length(F.get(f"gaps_{kind}", place)).alias("gap"),
            F.char_length(found).alias("length"),
            (F.char_length(value) >= least).alias("valid"),
            F.sha2(value, 256).alias("digest"),
            F.size(F.array_distinct(F.split(value, ""))).alias("characters"),
        )

    return F.coalesce(F.transform(f"found_{kind}", match), F.array())


def find_candidates(documents: DataFrame, owner: str, repository: str) -> DataFrame:
    """One row per document: row (a number of its own), doc_id, owner, repository and all its matches."""
    text = F.col("text")
    parts = []
    for kind, (pattern, _, _) in KINDS.items():
        some = text.rlike(pattern)
        parts.append(F.when(some, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias(f"found_{kind}"))
        parts.append(F.when(some, F.split(text, pattern, -1)).alias(f"gaps_{kind}"))
    keys = [F.monotonically_increasing_id().alias("row"), "doc_id"]
    keys += [F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository")]
    matches = F.concat(*(_described(order, kind) for order, kind in enumerate(KINDS)))
    return documents.select(*keys, *parts).select("row", "doc_id", "owner", "repository", matches.alias("matches"))


def ownership(spans: DataFrame) -> DataFrame:
    """How many distinct owners and repositories hold each digest.

    Each step counts keys that the step before made distinct, so every task
    first sums up its own rows and no value's holders meet in one place.
    """
    places = spans.groupBy("digest", "owner", "repository").agg(F.count(F.lit(1)).alias("copies"))
    owners = places.groupBy("digest", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return owners.groupBy("digest").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))


def scan_secrets(
    documents: DataFrame, folder: str, owner: str, repository: str, params: OwnershipParams = OwnershipParams()
) -> DataFrame:
    """One row per row of ``documents``: doc_id and ``spans``, in order of their starts.

    ``owner`` and ``repository`` name the columns that say who holds a text. A
    span has start and end (in characters, end exclusive), kind, owners and
    repositories that hold its value, and live. The matches are stored under ``folder``.
    """
    found = find_candidates(documents, owner, repository)
    found.write.parquet(f"{folder}/matches")
    stored = documents.sparkSession.read.schema(found.schema).parquet(f"{folder}/matches")

    of_kind = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    spans = stored.select("row", "owner", "repository", F.inline("matches"))
    spans = spans.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(of_kind))
    spans = spans.withColumn("start", F.col("end") - F.col("length")).where("valid")
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(0, Window.unboundedFollowing)
    narrow = F.col("kind") < _BROAD
    spans = spans.withColumn("reached", F.max(F.when(narrow, F.col("end"))).over(before))
    spans = spans.withColumn("next", F.min(F.when(narrow, F.col("start"))).over(after))
    apart = F.coalesce(F.col("reached") <= F.col("start"), F.lit(True)) & F.coalesce(F.col("next") >= F.col("end"), F.lit(True))
    spans = spans.where(narrow | apart).select("row", "owner", "repository", "digest", "kind", "start", "end", "characters")

    few = (F.col("owners") <= params.most_owners) & (F.col("repositories") <= params.most_repositories)
    judged = spans.join(ownership(spans), "digest").withColumn("live", few & (F.col("characters") >= params.least_characters))
    span = F.struct("start", "kind", "end", "owners", "repositories", "live")
    per_row = judged.where(narrow | F.col("live")).groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(
        F.coalesce("spans", F.array()),
        lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["kind"]).alias("kind"),
            s["owners"].alias("owners"), s["repositories"].alias("repositories"), s["live"].alias("live"),
        ),
    )
    return stored.select("row", "doc_id").join(per_row, "row", "left").select("doc_id", named.alias("spans"))


def span_digests(scanned: DataFrame) -> DataFrame:
    """Per document, counts of the spans by kind, a digest of those that always stay, and the list of all."""

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return scanned.select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != list(KINDS)[_BROAD])), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )
