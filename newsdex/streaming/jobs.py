"""Streaming jobs over article feed files and posting part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsdex.functions.stamps import stamp_time
from newsdex.operators.aliases import build_aliases
from newsdex.operators.archive import term_index
from newsdex.operators.gazetteer import GazetteerIndex
from newsdex.operators.pipeline import entity_postings
from newsdex.operators.quality import validate_articles
from newsdex.operators.versions import POSTING_STATE, buckets_of, refresh_postings, with_bucket
from newsdex.schemas import ARTICLES, POSTING_LINES
from newsdex.sources.posting_files import parse_posting_lines
from newsdex.sources.versioned import BucketedTable
from newsdex.streaming.epochs import EpochTable

POSTINGS_SCHEMA = ("article_id bigint, seg_no int, origin string, term string, label string, "
                   "title_key int, stamp string")


def article_feed(spark: SparkSession, feed_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Article feed files (Parquet, ``news_articles`` schema) as a stream, oldest first."""
    return (spark.readStream.schema(ARTICLES).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(feed_dir))


def posting_feed(spark: SparkSession, feed_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Posting part files (Parquet with ``value`` and ``src_file``) as a stream."""
    return (spark.readStream.schema(POSTING_LINES).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(feed_dir))


class Dictionaries:
    """Gazetteer and alias map, read and prepared once when a stream starts."""

    def __init__(self, gazetteer: DataFrame, country_forms: DataFrame):
        self.gazetteer = GazetteerIndex(gazetteer, persist=True)
        self.aliases = build_aliases(country_forms).cache()

    def postings(self, articles: DataFrame) -> DataFrame:
        return entity_postings(articles, None, None, tagger=None, title_mode="per_segment",
                               gazetteer_index=self.gazetteer, aliases=self.aliases)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def stream_entity_postings(spark: SparkSession, feed_dir: str, gazetteer: DataFrame,
                           country_forms: DataFrame, sink: str, checkpoint: str,
                           available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Append each micro-batch's postings to ``sink`` (one folder per epoch, overwritten
    on replay, so every article's postings land exactly once)."""
    dictionaries = Dictionaries(gazetteer, country_forms)
    out = EpochTable(spark, sink)

    def handle(batch: DataFrame, epoch: int) -> None:
        out.write(epoch, dictionaries.postings(batch))

    return _start(article_feed(spark, feed_dir, files_per_trigger), handle, checkpoint,
                  available_now)


def refresh_epoch(table: BucketedTable, batch: DataFrame, epoch: int, build) -> None:
    """Fold the articles of an epoch into a table of current postings. Only their buckets are
    read and rewritten. A replay starts from the versions before the epoch."""
    state = table.read(buckets_of(batch), before=epoch)
    table.write(epoch, with_bucket(refresh_postings(state, batch, build)))


def stream_refresh_postings(spark: SparkSession, feed_dir: str, gazetteer: DataFrame,
                            country_forms: DataFrame, sink: str, checkpoint: str,
                            available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Keep the postings of the current article versions in ``sink``: each batch adds those of
    its articles and deletes those of the versions that they supersede."""
    dictionaries = Dictionaries(gazetteer, country_forms)
    table = BucketedTable(spark, sink)

    def handle(batch: DataFrame, epoch: int) -> None:
        refresh_epoch(table, batch, epoch, dictionaries.postings)

    return _start(article_feed(spark, feed_dir, files_per_trigger), handle, checkpoint,
                  available_now)


def current_postings(spark: SparkSession, sink: str) -> DataFrame:
    """The postings that ``stream_refresh_postings`` keeps in ``sink``."""
    rows = BucketedTable(spark, sink).read()
    if rows is None:
        return spark.createDataFrame([], POSTINGS_SCHEMA)
    return rows.where(F.col("origin").isNotNull()).select(*POSTING_STATE)


def stream_validated_articles(spark: SparkSession, feed_dir: str, sink: str, checkpoint: str,
                              available_now: bool = True,
                              files_per_trigger: int = 1) -> StreamingQuery:
    """Validate each row; clean rows go to ``sink/articles``, failures with their reason
    to ``sink/quarantine``."""
    clean = EpochTable(spark, f"{sink}/articles")
    quarantine = EpochTable(spark, f"{sink}/quarantine")

    def handle(batch: DataFrame, epoch: int) -> None:
        checked = validate_articles(batch).persist()
        clean.write(epoch, checked.where(F.col("reason").isNull()))
        quarantine.write(epoch, checked.where(F.col("reason").isNotNull()))
        checked.unpersist()

    return _start(article_feed(spark, feed_dir, files_per_trigger), handle, checkpoint,
                  available_now)


def stream_term_index(spark: SparkSession, feed_dir: str, sink: str, checkpoint: str,
                      available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Keep the term index current: each epoch upserts the terms its lines touch into a
    new version of ``sink/index``; invalid lines go to ``sink/quarantine``.

    The index keeps, per term, the distinct (title_key, stamp) entries and the line
    count, so merging is a union of entry sets and a sum: batch boundaries do not
    change the result.
    """
    index = EpochTable(spark, f"{sink}/index")
    quarantine = EpochTable(spark, f"{sink}/quarantine")

    def handle(batch: DataFrame, epoch: int) -> None:
        parsed = parse_posting_lines(batch).persist()
        quarantine.write(epoch, parsed.where(~F.col("valid")).select("raw", "src_file"))
        fresh = term_index(parsed.where("valid").select("term", "title_key", "stamp"))
        previous = index.before(epoch)
        if previous is None:
            merged = fresh
        else:
            touched = fresh.select("term")
            unchanged = previous.join(touched, "term", "left_anti")
            changed = previous.join(touched, "term", "left_semi").unionByName(fresh)
            entries = F.sort_array(F.array_distinct(F.flatten(F.collect_list("entries"))))
            merged_changed = (changed.groupBy("term")
                              .agg(entries.alias("entries"),
                                   F.sum("n_postings").cast("long").alias("n_postings"))
                              .withColumn("n_entries", F.size("entries").cast("long")))
            merged = unchanged.unionByName(merged_changed.select(*unchanged.columns))
        index.write(epoch, merged)
        parsed.unpersist()

    return _start(posting_feed(spark, feed_dir, files_per_trigger), handle, checkpoint,
                  available_now)


def stream_new_entities(spark: SparkSession, feed_dir: str, gazetteer: DataFrame,
                        country_forms: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Report each entity term the first time the stream brings it.

    State: the table of seen terms (epoch-versioned). Each epoch reports the batch's
    terms that are not yet seen, with the earliest fetched article among them, and
    adds them to the state.
    """
    dictionaries = Dictionaries(gazetteer, country_forms)
    seen = EpochTable(spark, f"{sink}/seen")
    reports = EpochTable(spark, f"{sink}/reports")

    def handle(batch: DataFrame, epoch: int) -> None:
        fetched = batch.select("article_id", "fetched_at")
        terms = (dictionaries.postings(batch)
                 .where((F.col("origin") == "body") & (F.col("label") != "O"))
                 .select("term", "article_id").distinct()
                 .join(fetched, "article_id"))
        first = F.min(F.struct("fetched_at", "article_id"))
        per_term = terms.groupBy("term").agg(first.alias("_f")).select(
            "term", F.col("_f.article_id").alias("first_article"),
            F.col("_f.fetched_at").alias("first_fetched"))
        previous = seen.before(epoch)
        new = per_term if previous is None else per_term.join(previous, "term", "left_anti")
        new = new.persist()
        reports.write(epoch, new)
        state = new.select("term") if previous is None else previous.unionByName(new.select("term"))
        seen.write(epoch, state)
        new.unpersist()

    return _start(article_feed(spark, feed_dir, files_per_trigger), handle, checkpoint,
                  available_now)


def stream_hourly_country_counts(spark: SparkSession, feed_dir: str, gazetteer: DataFrame,
                                 country_forms: DataFrame, sink: str, checkpoint: str,
                                 lateness_hours: int = 24, available_now: bool = True,
                                 files_per_trigger: int = 1) -> StreamingQuery:
    """Hourly country hit counts by publication time, rows more than ``lateness_hours``
    late dropped. A window is emitted once no on-time row can still fall into it: the
    watermark is the latest fetch time seen, and a window [w, w+1h) is final when the
    watermark passes w + 1h + lateness. Open windows are kept as epoch-versioned state.
    """
    dictionaries = Dictionaries(gazetteer, country_forms)
    state = EpochTable(spark, f"{sink}/open")
    emitted = EpochTable(spark, f"{sink}/windows")
    horizon = F.expr(f"INTERVAL {lateness_hours + 1} HOURS")

    def handle(batch: DataFrame, epoch: int) -> None:
        timed = batch.withColumn("_t", stamp_time(F.col("stamp")))
        on_time = timed.where(F.col("_t").isNotNull() & (
            F.col("fetched_at") <= F.col("_t") + F.expr(f"INTERVAL {lateness_hours} HOURS")))
        hits = (dictionaries.postings(on_time.drop("_t")).where(F.col("origin") == "country")
                .join(on_time.select("article_id", "_t"), "article_id"))
        counts = (hits.groupBy(F.col("term").alias("country"),
                               F.date_trunc("hour", "_t").alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("n_hits"),
                       F.count_distinct("article_id").alias("n_articles")))
        mark = batch.agg(F.max("fetched_at").alias("m")).first()["m"]
        previous = state.before(epoch)
        if previous is not None:
            old_mark = previous.agg(F.max("watermark")).first()[0]
            mark = max(m for m in (mark, old_mark) if m is not None) if (mark or old_mark) else None
            counts = (previous.drop("watermark").unionByName(counts).groupBy("country", "window_start")
                      .agg(F.sum("n_hits").alias("n_hits"), F.sum("n_articles").alias("n_articles")))
        current = counts.withColumn("watermark", F.lit(mark).cast("timestamp_ntz")).persist()
        final = F.col("window_start") + horizon <= F.col("watermark")
        emitted.write(epoch, current.where(final).drop("watermark"))
        state.write(epoch, current.where(~final | F.col("watermark").isNull()))
        current.unpersist()

    return _start(article_feed(spark, feed_dir, files_per_trigger), handle, checkpoint,
                  available_now)


def hourly_counts_so_far(spark: SparkSession, sink: str, final: bool = False) -> DataFrame:
    """Windows emitted so far; with ``final`` (the input is known to be complete) the
    still-open windows are added too."""
    schema = "country string, window_start timestamp_ntz, n_hits bigint, n_articles bigint"
    done = EpochTable(spark, f"{sink}/windows").all_versions(schema)
    if not final:
        return done
    open_windows = EpochTable(spark, f"{sink}/open").latest()
    if open_windows is None:
        return done
    return done.unionByName(open_windows.drop("watermark"))
