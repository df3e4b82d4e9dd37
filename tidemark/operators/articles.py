"""From raw article lists to deduplicated news records.

The news API returns the latest ~10 articles per ticker on every poll, in
one of two layouts: current payloads wrap the article in a ``content``
object, legacy payloads put it at the top level. Payloads are parsed once
into Spark's VARIANT type, so both layouts (and every kind of dirt) are
handled by native path extraction and type checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NORMALIZED_COLUMNS = ("fetch_id", "ticker", "poll_ts", "position", "uid", "headline", "summary", "publisher", "link")
NEWS_RECORD_COLUMNS = ("uid", "ticker", "timestamp", "headline", "summary", "publisher", "link")


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(_type_of(v), F.lit("OBJECT")), F.lit(False))


def _string_at(v: Column, path: str) -> Column:
    """The string at ``path``, or NULL when missing or not a JSON string."""
    node = F.variant_get(v, path, "variant")
    return F.when(_type_of(node) == F.lit("STRING"), F.variant_get(v, path, "string"))


def parse_payloads(polls: DataFrame) -> DataFrame:
    """Adds ``_v`` (the parsed payload) and ``reason`` (NULL for JSON objects).

    Reasons: ``empty`` (empty or white space only), ``not_object`` (valid
    JSON that is not an object), ``malformed`` (anything else). Sessions of
    :func:`tidemark.session.build_session` take objects that repeat a key, and
    the last value counts.
    """
    # The parser stops at the end of the first value. The payload is read as the
    # first of two elements, and the second, its checksum, is only found if the
    # payload is exactly one value.
    check = F.crc32(F.col("payload").cast("binary"))
    both = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(","), check.cast("string"), F.lit("]")))
    staged = polls.withColumn("_both", both)
    alone = F.coalesce(F.try_variant_get("_both", "$[1]", "long") == check, F.lit(False))
    staged = staged.withColumn("_v", F.when(alone, F.variant_get("_both", "$[0]", "variant")))
    reason = (
        F.when(F.col("payload").isNull() | F.col("payload").rlike(r"^\s*$"), F.lit("empty"))
        .when(~alone, F.lit("malformed"))
        .when(~F.col("payload").rlike(r"^\s*\{"), F.lit("not_object"))
    )
    staged = staged.withColumn("reason", reason)
    # A filter on the reason would be pushed below the projection and parse every
    # payload twice; a generator keeps it above.
    staged = staged.drop("_both")
    return staged.select(F.inline(F.array(F.struct(*staged.columns))))


def article_uid(article_id: Column, headline: Column, ticker: Column) -> Column:
    """The article id when it is a non-empty string, else headline + ticker."""
    return F.when(article_id.isNotNull() & (article_id != F.lit("")), article_id).otherwise(
        F.concat(F.coalesce(headline, F.lit("")), ticker)
    )


def normalize_articles(polls: DataFrame) -> DataFrame:
    """One row per poll row whose payload is a JSON object, flattened.

    The article is ``content`` when that is an object (even ``{}``), else the
    top level; the layout is chosen once per row. headline and summary
    default to "", publisher (``provider.displayName``) to "unknown" and
    link (``canonicalUrl.url``) to "" whenever the value or its parent is
    missing, NULL or of another type. Text is kept exactly.
    """
    parsed = parse_payloads(polls).filter(F.col("reason").isNull())
    content = F.variant_get(F.col("_v"), "$.content", "variant")
    staged = parsed.withColumn("_a", F.when(_is_object(content), content).otherwise(F.col("_v")))
    a = F.col("_a")
    provider = F.variant_get(a, "$.provider", "variant")
    canonical = F.variant_get(a, "$.canonicalUrl", "variant")
    headline = F.coalesce(_string_at(a, "$.title"), F.lit(""))
    staged = staged.select(
        "fetch_id",
        "ticker",
        "poll_ts",
        "position",
        _string_at(a, "$.id").alias("_id"),
        headline.alias("headline"),
        F.coalesce(_string_at(a, "$.summary"), F.lit("")).alias("summary"),
        F.coalesce(F.when(_is_object(provider), _string_at(provider, "$.displayName")), F.lit("unknown")).alias(
            "publisher"
        ),
        F.coalesce(F.when(_is_object(canonical), _string_at(canonical, "$.url")), F.lit("")).alias("link"),
    )
    return staged.select(
        "fetch_id",
        "ticker",
        "poll_ts",
        "position",
        article_uid(F.col("_id"), F.col("headline"), F.col("ticker")).alias("uid"),
        "headline",
        "summary",
        "publisher",
        "link",
    )


def quarantine_article_payloads(polls: DataFrame) -> DataFrame:
    """fetch_id, ticker, poll_ts, reason for rows whose payload is not a JSON object."""
    return parse_payloads(polls).filter(F.col("reason").isNotNull()).select("fetch_id", "ticker", "poll_ts", "reason")


def dedup_articles(normalized: DataFrame, per_ticker: bool = False) -> DataFrame:
    """The first sighting of every article: earliest poll, then smallest fetch_id.

    Keyed by uid, or by (uid, ticker) with ``per_ticker``. An article can
    recur in hundreds of consecutive polls, so the first sighting is taken
    with a grouped min over a struct, which is combined map-side before the
    shuffle instead of gathering every sighting of a hot article in one task.
    """
    keys = ["uid", "ticker"] if per_ticker else ["uid"]
    payload = [c for c in ("ticker", "headline", "summary", "publisher", "link") if c not in keys]
    first = normalized.groupBy(*keys).agg(F.min(F.struct("poll_ts", "fetch_id", *payload)).alias("_f"))
    cols = {c: F.col(c) for c in keys}
    cols.update({c: F.col(f"_f.{c}") for c in payload})
    cols["timestamp"] = F.col("_f.poll_ts")
    return first.select(*[cols[c].alias(c) for c in NEWS_RECORD_COLUMNS])
