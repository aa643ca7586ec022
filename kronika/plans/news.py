"""Whole jobs over the scraped article lines (``article_records``).

Each function takes ``(spark, tables_dir)``, reads the stored tables from that
folder and returns the job's result as a lazy DataFrame. The chain is one
plan: raw lines -> clean articles -> comment cap -> enrichment -> report.
Jobs whose purpose includes an export write it below the session's
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kronika.operators import articles as A
from kronika.operators import cleaning as C
from kronika.operators import keywords as K
from kronika.operators import related as R
from kronika.operators import tagging as TG
from kronika.operators import text as X
from kronika.sources import files
from kronika.sources.tables import finish_version, latest_version, read_table, run_folder

ENRICHED_SCHEMA = (
    "seq bigint, title string, time timestamp_ntz, content string, images bigint, "
    "disc bigint, tags array<string>, year int, date date, weekday int, length int, "
    "word_count int, word_lengths array<int>, covid_count int, vaccine_count int"
)
CLEAN_SCHEMA = (
    "seq bigint, title string, time timestamp_ntz, content string, images bigint, "
    "disc bigint, tags array<string>"
)


def article_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "article_records").select("seq", "line")


def clean_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_article_records(article_lines(spark, tables_dir))


def measured_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean articles with the measures of their texts, for reports that need no
    more of them."""
    return C.clean_article_records(article_lines(spark, tables_dir), measures=A.text_measures())


def enriched_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.enrich_articles(A.filter_comment_outliers(measured_articles(spark, tables_dir)))


# -------------------------------------------------------------- cleaning job


def validate_article_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.validate_article_records(article_lines(spark, tables_dir))


def normalize_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.normalize_articles(article_lines(spark, tables_dir))


def dedup_articles_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dedup_articles_keep_first(C.normalize_articles(article_lines(spark, tables_dir)))


def clean_article_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaning job: raw lines of all source files to clean articles,
    written as UTF-8 JSON lines. Each run writes a new version folder below
    ``out_dir`` and returns it; it supersedes earlier ones for
    ``read_clean_articles``."""
    out = run_folder(spark, "clean_articles", parent=out_dir)
    files.sink_jsonl(clean_articles(spark, tables_dir), out)
    finish_version(spark, out)
    return files.scan_jsonl(spark, out, CLEAN_SCHEMA)


def read_clean_articles(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete output of ``clean_article_records`` below ``out_dir``."""
    return files.scan_jsonl(spark, latest_version(spark, out_dir, "clean_articles"), CLEAN_SCHEMA)


def duplicate_title_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads the parsed titles twice (first seq per title, then the rest), so
    their narrow projection is checkpointed and the lines are parsed once."""
    parsed = C.parse_article_lines(article_lines(spark, tables_dir)).select("seq", "title", "time_text")
    return C.duplicates_from_parsed(parsed.checkpoint(eager=True))


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report reads the parsed lines twice (counts and deduplication), so
    their narrow projection is checkpointed and the lines are parsed once."""
    parsed = C.parse_article_lines(article_lines(spark, tables_dir)).select("seq", "title", "valid")
    return C.report_from_parsed(parsed.checkpoint(eager=True))


def extract_json_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.extract_json_field(article_lines(spark, tables_dir), "content")


# ------------------------------------------------------------ enrichment


def filter_comment_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.filter_comment_outliers(clean_articles(spark, tables_dir))


def enrich_articles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enriched articles, exported as UTF-8 JSON lines for the document store
    into a new version folder below ``out_dir``."""
    out = run_folder(spark, "enriched_articles", parent=out_dir)
    # The texts are exported, so they are shuffled anyway and measured afterwards.
    files.sink_jsonl(A.enrich_articles(filter_comment_outliers(spark, tables_dir)), out)
    return files.scan_jsonl(spark, out, ENRICHED_SCHEMA)


def length_vs_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.length_vs_comments(enriched_articles(spark, tables_dir))


# ------------------------------------------------- document-store queries


def article_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.article_count(enriched_articles(spark, tables_dir))


def average_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.average_images(enriched_articles(spark, tables_dir))


def count_active_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.count_active_articles(enriched_articles(spark, tables_dir))


def first_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.first_article(enriched_articles(spark, tables_dir))


def top_tags_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_tags_in_year(enriched_articles(spark, tables_dir))


# ------------------------------------------------------------ analysis job


def article_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.article_extremes(clean_articles(spark, tables_dir))


def articles_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.articles_per_year(clean_articles(spark, tables_dir))


def articles_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.articles_per_tag(clean_articles(spark, tables_dir))


def distinct_tag_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.distinct_tag_count(clean_articles(spark, tables_dir))


def articles_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.articles_per_month(clean_articles(spark, tables_dir))


def quietest_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.quietest_month(clean_articles(spark, tables_dir))


def total_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.total_words(measured_articles(spark, tables_dir))


def average_word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.average_word_length(measured_articles(spark, tables_dir))


def longest_shortest_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.longest_shortest_article(measured_articles(spark, tables_dir))


def top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_tags(clean_articles(spark, tables_dir))


def top_title_words_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_title_words_in_year(clean_articles(spark, tables_dir))


def top_content_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_content_words(clean_articles(spark, tables_dir))


def top_articles_by_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_articles_by_mentions(measured_articles(spark, tables_dir))


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.corpus_summary(measured_articles(spark, tables_dir))


# -------------------------------------------------------- dashboard series


def articles_per_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.articles_per_weekday(enriched_articles(spark, tables_dir))


def cumulative_articles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.cumulative_articles_by_year(enriched_articles(spark, tables_dir))


def topic_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.topic_timeline(enriched_articles(spark, tables_dir))


def article_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.article_length_histogram(enriched_articles(spark, tables_dir))


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.word_length_histogram(enriched_articles(spark, tables_dir))


def tag_share_with_others(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag counts feed both the top slices and the total, so they are
    checkpointed (one row per tag) and the article lines are parsed once."""
    counts = A.articles_per_tag(enriched_articles(spark, tables_dir), keep_untagged=True)
    return A.tag_share_from_counts(counts.checkpoint(eager=True))


def article_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words and the number of articles come from one stored copy of the
    clean texts, so the lines are parsed once."""
    return K.article_keywords(clean_articles(spark, tables_dir).select("seq", "content").checkpoint(eager=True))


def related_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five articles to read next for each article."""
    articles = clean_articles(spark, tables_dir).select("seq", "title", "content").checkpoint(eager=True)
    return R.related_articles(K.article_keywords(articles.select("seq", "content")), articles.select("seq", "title"))


def suggest_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three tags for every article without tags, and for a held-out fifth of the
    tagged ones to judge them by."""
    return TG.suggest_tags(clean_articles(spark, tables_dir).select("seq", "title", "content", "tags").checkpoint(eager=True))


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.trending_words(clean_articles(spark, tables_dir).select("seq", "time", "content").checkpoint(eager=True))


# ------------------------------------------------------ raw-line word counts


def article_initial_letter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.article_initial_letter_counts(article_lines(spark, tables_dir))


def top_article_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.top_article_words(article_lines(spark, tables_dir))


def top_long_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.top_long_words(X.extract_json_field(article_lines(spark, tables_dir), "content"))


# ---------------------------------------------------------------- dashboard


def dashboard_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eight dashboard series from one materialized enrichment, in long
    form: ``series, key, value, extra``.

    The enriched table is checkpointed once to the session's checkpoint
    folder, so parsing and cleaning run a single time for the eight series.
    """
    series_columns = ["seq", "time", "year", "weekday", "length", "word_count", "word_lengths",
                      "disc", "tags", "covid_count", "vaccine_count"]
    enriched = enriched_articles(spark, tables_dir).select(series_columns).checkpoint(eager=True)

    def long(df: DataFrame, name: str, key: str, value: str, extra: str | None = None) -> DataFrame:
        return df.select(
            F.lit(name).alias("series"),
            F.col(key).cast("string").alias("key"),
            F.col(value).cast("double").alias("value"),
            (F.col(extra).cast("double") if extra else F.lit(None).cast("double")).alias("extra"),
        )

    parts = [
        long(A.cumulative_articles_by_year(enriched), "cumulative_articles_by_year", "year", "cumulative"),
        long(A.articles_per_year(enriched), "articles_per_year", "year", "n"),
        long(A.length_vs_comments(enriched), "length_vs_comments", "seq", "length", "disc"),
        long(A.tag_share_with_others(enriched), "tag_share_with_others", "label", "n", "pct"),
        long(A.article_length_histogram(enriched), "article_length_histogram", "bin", "n", "lower"),
        long(A.word_length_histogram(enriched), "word_length_histogram", "bin", "n", "lower"),
        long(A.topic_timeline(enriched), "topic_timeline", "year_month", "covid", "vaccine"),
        long(A.articles_per_weekday(enriched), "articles_per_weekday", "weekday", "n"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ------------------------------------------ expected results in DuckDB SQL
#
# The same results stated in DuckDB SQL over the stored tables, used by the
# tests as an independent check of the Spark jobs.

CLEAN_ARTICLES_CTE = r"""
parsed AS (
  SELECT seq, line, coalesce(json_valid(line), false) AS ok FROM article_records
), typed AS (
  SELECT seq,
    CASE WHEN ok THEN CASE WHEN json_type(line) = 'OBJECT' THEN true ELSE false END ELSE false END AS obj,
    CASE WHEN ok THEN CASE WHEN json_type(line) = 'OBJECT' AND json_type(line, '$.title') = 'VARCHAR'
      THEN json_extract_string(line, '$.title') END END AS title,
    CASE WHEN ok THEN CASE WHEN json_type(line) = 'OBJECT' AND json_type(line, '$.time') = 'VARCHAR'
      THEN json_extract_string(line, '$.time') END END AS time_text,
    CASE WHEN ok THEN CASE WHEN json_type(line) = 'OBJECT' AND json_type(line, '$.content') = 'VARCHAR'
      THEN json_extract_string(line, '$.content') END END AS content,
    CASE WHEN ok THEN CASE WHEN json_type(line) = 'OBJECT' AND json_type(line, '$.images') IN ('UBIGINT', 'BIGINT')
      THEN TRY_CAST(json_extract(line, '$.images') AS BIGINT) END END AS images,
    CASE WHEN ok THEN CASE WHEN json_type(line) = 'OBJECT' AND json_type(line, '$.disc') IN ('UBIGINT', 'BIGINT')
      THEN TRY_CAST(json_extract(line, '$.disc') AS BIGINT) END END AS disc,
    CASE WHEN ok THEN CASE WHEN json_type(line) = 'OBJECT' AND json_type(line, '$.tags') = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(line, '$.tags[*]'),
                                                lambda x: json_type(x) = 'VARCHAR')), true)
      THEN json_extract_string(line, '$.tags[*]') END END AS tags
  FROM parsed
), checked AS (
  SELECT *, (title IS NOT NULL AND time_text IS NOT NULL AND content IS NOT NULL
      AND images IS NOT NULL AND disc IS NOT NULL AND tags IS NOT NULL
      AND coalesce(regexp_full_match(time_text,
        '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-](0[0-9]|1[0-4]):[0-5][0-9])'), false)
      AND try_strptime(substr(time_text, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL) AS valid
  FROM typed
), normalized AS (
  SELECT seq, lower(title) AS title,
    CAST(strptime(substr(time_text, 1, 19), '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS time,
    lower(content) AS content, images, disc,
    list_transform(tags, lambda t: lower(t)) AS tags
  FROM checked WHERE valid
), clean AS (
  SELECT * FROM normalized WHERE seq IN (SELECT min(seq) FROM normalized GROUP BY title)
), capped AS (
  SELECT * FROM clean WHERE disc <= 13000
), enriched AS (
  SELECT *, CAST(year(time) AS INTEGER) AS year, CAST(time AS DATE) AS date,
    CAST(isodow(time) AS INTEGER) AS weekday,
    CAST(len(string_split(content, ' ')) AS INTEGER) AS length,
    CAST(len(string_split(content, ' ')) AS INTEGER) AS word_count,
    list_transform(string_split(content, ' '), lambda p: CAST(length(p) AS INTEGER)) AS word_lengths,
    CASE WHEN contains(title, 'covid') OR contains(title, 'koronavirus') OR contains(title, 'korona')
      OR contains(title, 'kovid') THEN 1 ELSE 0 END AS covid_count,
    CASE WHEN contains(title, 'vakcína') OR contains(title, 'vakcíny') OR contains(title, 'vakcinace')
      THEN 1 ELSE 0 END AS vaccine_count
  FROM capped
)
"""

_WS = r"[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+"
_WORD = r"[\p{L}\p{N}_]+"


def _with_articles(select: str) -> str:
    return "WITH " + CLEAN_ARTICLES_CTE + select


VALIDATE_ARTICLE_RECORDS_SQL = _with_articles("SELECT seq, valid FROM checked")
NORMALIZE_ARTICLES_SQL = _with_articles("SELECT * FROM normalized")
DEDUP_ARTICLES_KEEP_FIRST_SQL = _with_articles("SELECT * FROM clean")
CLEAN_ARTICLE_RECORDS_SQL = _with_articles("SELECT * FROM clean")
FILTER_COMMENT_OUTLIERS_SQL = _with_articles("SELECT * FROM capped")
ENRICH_ARTICLES_SQL = _with_articles("SELECT * FROM enriched")
LENGTH_VS_COMMENTS_SQL = _with_articles("SELECT seq, length, disc FROM enriched")
ARTICLE_COUNT_SQL = _with_articles("SELECT count(*)::BIGINT AS n FROM enriched")
AVERAGE_IMAGES_SQL = _with_articles("SELECT avg(images)::DOUBLE AS avg_images FROM enriched")
COUNT_ACTIVE_ARTICLES_SQL = _with_articles("SELECT count(*) FILTER (WHERE disc > 100)::BIGINT AS n FROM enriched")
FIRST_ARTICLE_SQL = _with_articles("SELECT seq, title, time, disc FROM enriched ORDER BY seq LIMIT 1")
TOP_TAGS_IN_YEAR_SQL = _with_articles("""
, counts AS (SELECT t.tag, count(*)::BIGINT AS n FROM enriched, unnest(tags) AS t(tag)
             WHERE year(time) = 2022 GROUP BY t.tag)
SELECT tag, n, CAST(row_number() OVER (ORDER BY n DESC, tag) AS INTEGER) AS rank
FROM counts QUALIFY rank <= 20""")
ARTICLE_EXTREMES_SQL = _with_articles("""
SELECT arg_min(title, (time, seq)) AS oldest_title, min(time) AS oldest_time,
  arg_min(title, (-disc, seq)) AS most_discussed_title, max(disc) AS most_discussed,
  arg_min(title, (-images, seq)) AS most_images_title, max(images) AS most_images,
  sum(disc)::BIGINT AS total_comments
FROM clean""")
ARTICLES_PER_YEAR_SQL = _with_articles(
    "SELECT CAST(year(time) AS INTEGER) AS year, count(*)::BIGINT AS n FROM clean GROUP BY 1")
ARTICLES_PER_TAG_SQL = _with_articles(
    "SELECT t.tag, count(*)::BIGINT AS n FROM clean, unnest(tags) AS t(tag) GROUP BY t.tag")
DISTINCT_TAG_COUNT_SQL = _with_articles(
    "SELECT count(DISTINCT t.tag)::BIGINT AS n FROM clean, unnest(tags) AS t(tag)")
ARTICLES_PER_MONTH_SQL = _with_articles(
    "SELECT CAST(month(time) AS INTEGER) AS month, count(*)::BIGINT AS n FROM clean GROUP BY 1")
QUIETEST_MONTH_SQL = _with_articles("""
SELECT CAST(month(time) AS INTEGER) AS month, count(*)::BIGINT AS n FROM clean
GROUP BY 1 ORDER BY n, month LIMIT 1""")
ARTICLES_PER_WEEKDAY_SQL = _with_articles("""
SELECT CAST(d.weekday AS INTEGER) AS weekday, count(e.seq)::BIGINT AS n
FROM range(1, 8) AS d(weekday) LEFT JOIN enriched e ON e.weekday = d.weekday GROUP BY 1""")
TOTAL_WORDS_SQL = _with_articles(
    f"SELECT coalesce(sum(len(regexp_extract_all(content, '{_WS}'))), 0)::BIGINT AS n FROM clean")
AVERAGE_WORD_LENGTH_SQL = _with_articles(f"""
, words AS (SELECT unnest(regexp_extract_all(content, '{_WS}')) AS w FROM clean)
SELECT (sum(length(w))::DOUBLE / nullif(count(w), 0))::DOUBLE AS avg_length FROM words""")
LONGEST_SHORTEST_ARTICLE_SQL = _with_articles(f"""
, counted AS (SELECT seq, title, len(regexp_extract_all(content, '{_WS}'))::BIGINT AS w FROM clean)
SELECT arg_min(title, (-w, seq)) AS longest_title, max(w) AS longest_words,
       arg_min(title, (w, seq)) AS shortest_title, min(w) AS shortest_words FROM counted""")
CUMULATIVE_ARTICLES_BY_YEAR_SQL = _with_articles("""
, per_year AS (SELECT year, count(*) AS n FROM enriched GROUP BY year)
SELECT year, (sum(n) OVER (ORDER BY year))::BIGINT AS cumulative FROM per_year""")
TOPIC_TIMELINE_SQL = _with_articles("""
SELECT strftime(time, '%Y-%m') AS year_month, sum(covid_count)::BIGINT AS covid,
       sum(vaccine_count)::BIGINT AS vaccine FROM enriched GROUP BY 1""")


def _histogram_sql(values: str, lo: float, hi: float, bins: int) -> str:
    width = (hi - lo) / bins
    return _with_articles(f"""
, vals AS ({values}), inside AS (SELECT v FROM vals WHERE v BETWEEN {lo} AND {hi}),
binned AS (SELECT least(CAST(floor((v - {lo}) / {width!r}) AS INTEGER) + 1, {bins}) AS bin FROM inside)
SELECT CAST(b.bin AS INTEGER) AS bin, {lo} + (b.bin - 1) * {width!r} AS lower,
  CASE WHEN b.bin = {bins} THEN {float(hi)!r} ELSE {lo} + b.bin * {width!r} END AS upper,
  count(x.bin)::BIGINT AS n
FROM range(1, {bins + 1}) AS b(bin) LEFT JOIN binned x ON x.bin = b.bin GROUP BY b.bin""")


ARTICLE_LENGTH_HISTOGRAM_SQL = _histogram_sql("SELECT word_count AS v FROM enriched", 0.0, 1000.0, 19)
WORD_LENGTH_HISTOGRAM_SQL = _histogram_sql("SELECT unnest(word_lengths) AS v FROM enriched", 0.0, 20.0, 19)
TOP_TAGS_SQL = _with_articles("""
, counts AS (SELECT t.tag, count(*)::BIGINT AS n FROM clean, unnest(tags) AS t(tag) GROUP BY t.tag),
ranked AS (SELECT tag, n, CAST(row_number() OVER (ORDER BY n DESC, tag) AS INTEGER) AS rank FROM counts)
SELECT tag, n, rank FROM ranked WHERE rank BETWEEN 2 AND 6""")
TAG_SHARE_WITH_OTHERS_SQL = _with_articles("""
, occ AS (SELECT CASE WHEN len(tags) = 0 THEN [NULL::VARCHAR] ELSE tags END AS tl FROM enriched),
counts AS (SELECT t.tag, count(*)::BIGINT AS n FROM occ, unnest(tl) AS t(tag) GROUP BY t.tag),
ranked AS (SELECT tag, n, row_number() OVER (ORDER BY n DESC, tag NULLS LAST) AS r FROM counts),
total AS (SELECT sum(n) AS t FROM counts),
slices AS (
  SELECT tag AS label, n FROM ranked WHERE r <= 5
  UNION ALL
  SELECT 'Others' AS label, sum(n) AS n FROM ranked WHERE r > 5 HAVING sum(n) > 0)
SELECT label, n::BIGINT AS n, (100.0 * n / t)::DOUBLE AS pct FROM slices, total""")
TOP_TITLE_WORDS_IN_YEAR_SQL = _with_articles(f"""
, words AS (SELECT unnest(regexp_extract_all(title, '{_WS}')) AS word FROM clean WHERE year(time) = 2021),
counts AS (SELECT word, count(*)::BIGINT AS n FROM words WHERE length(word) >= 3 GROUP BY word),
ranked AS (SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank FROM counts)
SELECT word, n, rank FROM ranked WHERE rank BETWEEN 2 AND 6""")
TOP_CONTENT_WORDS_SQL = _with_articles(f"""
, words AS (SELECT unnest(regexp_extract_all(content, '{_WS}')) AS word FROM clean),
counts AS (SELECT word, count(*)::BIGINT AS n FROM words WHERE length(word) >= 6 GROUP BY word),
ranked AS (SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank FROM counts)
SELECT word, n, rank FROM ranked WHERE rank BETWEEN 2 AND 9""")
TOP_ARTICLES_BY_MENTIONS_SQL = _with_articles("""
, counted AS (SELECT title, ((length(content) - length(replace(content, 'covid-19', ''))) // 8)::BIGINT AS mentions
              FROM clean),
ranked AS (SELECT title, mentions, CAST(row_number() OVER (ORDER BY mentions DESC, title) AS INTEGER) AS rank
           FROM counted WHERE mentions > 0)
SELECT title, mentions, rank FROM ranked WHERE rank BETWEEN 2 AND 4""")
ARTICLE_KEYWORDS_SQL = _with_articles(f"""
, words AS (SELECT seq, unnest(regexp_extract_all(lower(content), '{_WORD}')) AS word FROM clean),
counts AS (SELECT seq, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS d FROM words WHERE length(word) >= 6 GROUP BY seq, word),
scored AS (SELECT seq, word, n, n * ln((SELECT count(*) FROM clean)::DOUBLE / d) AS score FROM counts),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY seq ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank FROM scored WHERE score > 0)
SELECT seq, rank, word, n, score FROM ranked WHERE rank <= 5""")
RELATED_ARTICLES_SQL = f"""
WITH keywords AS ({ARTICLE_KEYWORDS_SQL}),
titles AS ({CLEAN_ARTICLE_RECORDS_SQL}),
lengths AS (SELECT seq, sum(score * score) AS s FROM keywords GROUP BY seq),
common AS (SELECT a.seq, b.seq AS related_seq, sum(a.score * b.score) AS ab
           FROM keywords a JOIN keywords b ON a.word = b.word AND a.seq <> b.seq GROUP BY ALL),
scored AS (SELECT c.seq, c.related_seq, round(ab / sqrt(x.s * y.s), 6) AS similarity
           FROM common c JOIN lengths x ON x.seq = c.seq JOIN lengths y ON y.seq = c.related_seq),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY seq ORDER BY similarity DESC, related_seq) AS INTEGER) AS rank FROM scored)
SELECT r.seq, r.rank, r.related_seq, t.title AS related_title, r.similarity
FROM ranked r JOIN titles t ON t.seq = r.related_seq WHERE r.rank <= 5"""
TRENDING_WORDS_SQL = _with_articles(f"""
, dated AS (SELECT year(time) * 12 + month(time) AS m, strftime(time, '%Y-%m') AS month,
                   list_distinct(regexp_extract_all(lower(content), '{_WORD}')) AS words FROM clean),
totals AS (SELECT m, any_value(month) AS month, count(*) AS n FROM dated GROUP BY m),
counts AS (SELECT m, word, count(*) AS n FROM (SELECT m, unnest(words) AS word FROM dated) WHERE length(word) >= 6 GROUP BY ALL),
shares AS (
  SELECT t.month, c.word, c.n AS articles, c.n::DOUBLE / t.n AS share,
    coalesce((SELECT sum(e.n) FROM counts e WHERE e.word = c.word AND e.m BETWEEN c.m - 12 AND c.m - 1), 0)::DOUBLE
      / (SELECT sum(e.n) FROM totals e WHERE e.m BETWEEN c.m - 12 AND c.m - 1) AS earlier_share
  FROM counts c JOIN totals t ON t.m = c.m),
ranked AS (SELECT *, share - earlier_share AS rise,
             CAST(row_number() OVER (PARTITION BY month ORDER BY round(share - earlier_share, 9) DESC, word) AS INTEGER) AS rank
           FROM shares WHERE share - earlier_share > 0)
SELECT month, rank, word, articles, share, earlier_share, rise FROM ranked WHERE rank <= 10""")
CORPUS_SUMMARY_SQL = _with_articles(f"""
, per AS (SELECT count(*)::BIGINT AS articles,
    coalesce(sum(len(regexp_extract_all(content, '{_WS}'))), 0)::BIGINT AS total_words,
    sum(disc)::BIGINT AS total_comments,
    CAST(min(year(time)) AS INTEGER) AS first_year, CAST(max(year(time)) AS INTEGER) AS last_year FROM clean),
words AS (SELECT unnest(regexp_extract_all(content, '{_WS}')) AS w FROM clean),
avgw AS (SELECT (sum(length(w))::DOUBLE / nullif(count(w), 0))::DOUBLE AS avg_word_length FROM words),
tagc AS (SELECT count(DISTINCT t.tag)::BIGINT AS distinct_tags FROM clean, unnest(tags) AS t(tag))
SELECT articles, total_words, avg_word_length, total_comments, distinct_tags, first_year, last_year
FROM per, avgw, tagc""")
DUPLICATE_TITLE_REPORT_SQL = _with_articles("""
, titled AS (SELECT seq, title, time_text FROM typed WHERE obj AND title IS NOT NULL)
SELECT seq, title, time_text AS time FROM titled
WHERE seq NOT IN (SELECT min(seq) FROM titled GROUP BY title)""")
CLEANING_REPORT_SQL = _with_articles("""
, c AS (SELECT count(*)::BIGINT AS input_rows,
          (count(title) - count(DISTINCT title))::BIGINT AS raw_duplicates,
          count(*) FILTER (WHERE valid)::BIGINT AS valid_rows FROM checked),
o AS (SELECT count(*)::BIGINT AS output_rows, (count(*) - count(DISTINCT title))::BIGINT AS remaining_duplicates
      FROM clean)
SELECT input_rows, raw_duplicates, valid_rows, output_rows, remaining_duplicates,
  CASE WHEN input_rows > 0 THEN valid_rows::DOUBLE / input_rows END AS valid_share,
  CASE WHEN input_rows > 0 THEN 1 - valid_rows::DOUBLE / input_rows END AS invalid_share
FROM c, o""")

EXTRACT_JSON_FIELD_CTE = r"""
contents AS (
  SELECT seq, CASE WHEN coalesce(json_valid(line), false) THEN
    CASE WHEN json_type(line) = 'OBJECT' AND json_type(line, '$.content') = 'VARCHAR'
         THEN json_extract_string(line, '$.content') END END AS value
  FROM article_records
), fields AS (SELECT seq, value FROM contents WHERE value IS NOT NULL AND value <> '')
"""
EXTRACT_JSON_FIELD_SQL = "WITH " + EXTRACT_JSON_FIELD_CTE + "SELECT seq, value FROM fields"
ARTICLE_INITIAL_LETTER_COUNTS_SQL = "WITH " + EXTRACT_JSON_FIELD_CTE + f"""
, words AS (SELECT unnest(regexp_extract_all(lower(value), '{_WS}')) AS w FROM fields)
SELECT substr(w, 1, 1) AS letter, count(*)::BIGINT AS n FROM words
WHERE contains('abcdefghijklmnopqrstuvwxyzěščřžýáíéúů', substr(w, 1, 1)) GROUP BY 1"""
TOP_ARTICLE_WORDS_SQL = "WITH " + EXTRACT_JSON_FIELD_CTE + f"""
, words AS (SELECT unnest(regexp_extract_all(lower(value), '{_WORD}')) AS word FROM fields),
counts AS (SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word),
ranked AS (SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank FROM counts)
SELECT rank, regexp_replace(word, '[^\\x00-\\x7F]', '', 'g') AS label, n FROM ranked
WHERE rank <= 20 AND regexp_replace(word, '[^\\x00-\\x7F]', '', 'g') <> ''"""
TOP_LONG_WORDS_SQL = "WITH " + EXTRACT_JSON_FIELD_CTE + f"""
, words AS (SELECT unnest(regexp_extract_all(lower(value), '{_WORD}')) AS word FROM fields),
counts AS (SELECT word, count(*)::BIGINT AS n FROM words WHERE length(word) >= 6 GROUP BY word),
ranked AS (SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank FROM counts)
SELECT rank, word, n FROM ranked WHERE rank <= 20"""
