"""Removes boilerplate: lines that appear on too large a fraction of their site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    array_union,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    md5,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    try_parse_url,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from wheeltrack.functions.columns import unique_column_name
from wheeltrack.llm.tables import (
    document_key,
    skew_aware_join,
    prefilter_by_bitmap,
    store,
)
from wheeltrack.session import get_shuffle_partitions
from wheeltrack.storage import release_materialized

MAX_RATIO = 0.01
# On a small site every line has a high ratio, so also require a minimum page count.
MIN_PAGES = 3
# Above this overlap with other pages, a page is a near-duplicate rather than one with boilerplate.
COPY_PERCENT = 80
WORD = r"[^ \t\r\n]+"

_PADDING = " \t\r"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without `www.`, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def strip_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    output: str = "stripped",
) -> DataFrame:
    """Add a struct column `output` with the cleaned `text`, original `n_lines` and `n_dropped`.

    A line is boilerplate for a host if it appears on at least `min_pages` of the host's pages and
    on strictly more than `max_ratio` of them. It is then removed from all of the host's pages.
    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage
    returns. Blank lines are kept.

    Duplication alone does not turn text into boilerplate. Identical texts count as one page per
    host, and all near-duplicates containing a line count as one page for that line. A page is a
    near-duplicate if more than `COPY_PERCENT` percent of its characters are in frequent lines, or
    if its word bigram overlap with the representative page of such a line exceeds that threshold.
    Lines that are boilerplate on other pages are still removed from duplicates.

    All rows are kept, including duplicates and rows with a null id or text. A null text stays null
    and has zero lines. Rows with a null host are treated as one site. All columns are preserved,
    except that an existing `output` column is replaced. Empty input gives empty output.
    """
    site = xxhash64(host).alias("site")
    row_key = struct(document_key(), site)
    page_key = struct(site, unhex(md5("text")).alias("digest"))
    rows = store(
        docs.select(
            row_key.alias("row"),
            page_key.alias("page"),
            regexp_count("text", lit(WORD)).cast("long").alias("n_words"),
            transform(split("text", "\n"), _hashed_line).alias("lines"),
        )
    )
    texts = docs.select(page_key.alias("page"), "text")
    positions_df = _boilerplate_positions(rows, texts, max_ratio, min_pages)
    release_materialized(rows)

    key_col, positions_col, lines_col = (
        unique_column_name(docs, f"{output}_{suffix}")
        for suffix in ("key", "positions", "lines")
    )
    dropped_positions = coalesce(positions_col, array().cast("array<int>"))
    n_lines = coalesce(array_size(lines_col), lit(0))
    kept_positions = array_except(
        sequence(lit(0), array_size(lines_col) - 1), dropped_positions
    )
    stripped = struct(
        array_join(transform(kept_positions, lambda i: col(lines_col)[i]), "\n").alias(
            "text"
        ),
        n_lines.cast("long").alias("n_lines"),
        size(dropped_positions).cast("long").alias("n_dropped"),
    )
    # The positions table grows with the corpus, so force a sort-merge join instead of a broadcast.
    return (
        docs.join(
            positions_df.toDF(key_col, positions_col).hint("merge"),
            row_key == col(key_col),
            "left",
        )
        .withColumn(lines_col, split("text", "\n"))
        .withColumn(output, stripped)
        .drop(key_col, positions_col, lines_col)
    )


def _hashed_line(line: Column) -> Column:
    trimmed = btrim(line, lit(_PADDING))
    line_hash = when(trimmed != "", xxhash64(trimmed))
    return struct(line_hash.alias("hash"), length(trimmed).alias("size"))


def _site_line_key(line: str) -> Column:
    return struct("page.site", col(line).alias("line")).alias("site_line")


def _array_sum(array_col: str) -> Column:
    return aggregate(array_col, lit(0).cast("long"), lambda acc, x: acc + x)


def _exceeds_copy_threshold(numerator: Column, denominator: Column) -> Column:
    return 100 * numerator.cast("long") > COPY_PERCENT * denominator.cast("long")


def _boilerplate_positions(
    rows: DataFrame, texts: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the positions of the boilerplate lines for each `row` that has any."""
    occurrences = (
        rows.withColumn("n_chars", _array_sum("lines.size"))
        .select("*", posexplode("lines").alias("position", "line"))
        .filter(col("line.hash").isNotNull())
        .select(
            "row",
            "page",
            "n_words",
            "n_chars",
            "position",
            "line",
            _site_line_key("line.hash"),
        )
    )
    frequent_lines = _frequent_lines(
        rows.dropDuplicates(["page"]), max_ratio, min_pages
    )
    candidate_pages = store(
        skew_aware_join(occurrences, frequent_lines, "site_line", "n_pages")
        .groupBy("page", "n_words", "n_chars", "site_pages")
        .agg(collect_set(struct("position", "line.hash", "line.size")).alias("lines"))
    )
    near_duplicates = _find_near_duplicate_pages(candidate_pages, texts)
    is_copy = _exceeds_copy_threshold(
        _array_sum("lines.size"), col("n_chars")
    ) | isnotnull("edited")
    flagged_pages = candidate_pages.join(
        near_duplicates, col("page") == col("edited"), "left"
    )
    deduplicated_count = count_if(~col("is_copy")) + bool_or("is_copy").cast("long")
    n_pages = col("n_pages")
    boilerplate = store(
        _explode_site_lines(flagged_pages.withColumn("is_copy", is_copy))
        .groupBy("site_line", "site_pages")
        .agg(deduplicated_count.alias("n_pages"))
        .filter((n_pages >= min_pages) & (n_pages / col("site_pages") > max_ratio))
    )
    matches = skew_aware_join(occurrences, boilerplate, "site_line", "n_pages")
    positions_df = store(
        matches.groupBy("row").agg(collect_set("position").alias("positions"))
    )
    release_materialized(frequent_lines, candidate_pages, near_duplicates, boilerplate)
    return positions_df


def _frequent_lines(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """Return each `site_line` that meets both thresholds before near-duplicates are collapsed."""
    # Give every page one null sentinel line, whose count is then the site's total page count.
    distinct_lines = array_union("lines.hash", array(lit(None).cast("long")))
    counts = store(
        pages.select("page", explode_outer(distinct_lines).alias("line"))
        .groupBy(_site_line_key("line"))
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
        .withColumn("site", col("site_line.site"))
    )
    is_total = isnull("site_line.line")
    site_totals = counts.filter(is_total).select(
        "site", col("n_pages").alias("site_pages")
    )
    line_counts = skew_aware_join(
        counts.filter(~is_total), site_totals, "site", "site_pages"
    )
    frequent_lines = store(
        line_counts.filter(col("n_pages") / col("site_pages") > max_ratio)
    )
    release_materialized(counts)
    return frequent_lines


def _explode_site_lines(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per page and distinct `site_line`."""
    exploded = pages.withColumn("line", explode(array_distinct("lines.hash")))
    return exploded.select("*", _site_line_key("line")).drop("lines", "line")


def _find_near_duplicate_pages(
    candidate_pages: DataFrame, texts: DataFrame
) -> DataFrame:
    """Find pages similar to one of their lines' representative pages; return both as `edited`.

    Changing one word changes the whole line's hash, so the fraction of frequent lines misses
    near-duplicates with long lines. A line's representative page has the most common word count,
    with ties broken by the smallest digest.
    """
    page_lines = _explode_site_lines(candidate_pages).select(
        "site_line", "page", "n_words"
    )
    sort_key = struct(-col("n"), "page", "n_words")
    representatives = store(
        page_lines.groupBy("site_line", "n_words")
        .agg(count("*").alias("n"), F.min("page").alias("page"))
        .groupBy("site_line")
        .agg(F.min(sort_key).alias("typical"), F.sum("n").alias("n_pages"))
    )
    length_cols = "n_words", "typical.n_words"
    # One representative may pair with a third of all pages, so salt the join key to avoid skew.
    salt = pmod(xxhash64("page"), lit(get_shuffle_partitions(texts.sparkSession)))
    pairs = store(
        skew_aware_join(page_lines, representatives, "site_line", "n_pages")
        .filter(col("page") != col("typical.page"))
        .filter(_exceeds_copy_threshold(least(*length_cols), greatest(*length_cols)))
        .select("page", col("typical.page").alias("partner"), salt.alias("salt"))
        .distinct()
    )
    pair_member = explode(array("page", "partner"))
    next_words = F.slice("words", 2, size("words"))
    paired_pages = pairs.select(pair_member.alias("page"))
    # Spark would push a semi-join below the bitmap filter and shuffle every text. Casting the join
    # keys to exactly the same type avoids an extra shuffle for the join.
    bigram_sets = store(
        prefilter_by_bitmap(texts, paired_pages, "page")
        .withColumn("page", col("page").cast(paired_pages.schema["page"].dataType))
        .dropDuplicates(["page"])
        .join(paired_pages.distinct().hint("merge"), "page")
        .withColumn("words", regexp_extract_all(lower("text"), lit(WORD), 0))
        .select(
            "page",
            zip_with("words", next_words, lambda a, b: xxhash64(a, b)).alias("all"),
        )
        .select("page", array_distinct("all").alias("own"))
    )
    partner_bigrams = (
        pairs.drop("page")
        .distinct()
        .join(bigram_sets.toDF("partner", "other"), "partner")
    )
    n_shared = size(array_intersect("own", "other"))
    near_duplicates = store(
        pairs.join(bigram_sets, "page")
        .join(partner_bigrams, ["partner", "salt"])
        .filter(_exceeds_copy_threshold(n_shared, greatest(size("own"), size("other"))))
        .select(pair_member.alias("edited"))
        .distinct()
    )
    release_materialized(representatives, pairs, bigram_sets)
    return near_duplicates


def drop_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove boilerplate from `text`, keeping the same columns; see `strip_boilerplate`.

    Pages that contain only boilerplate are dropped. Pages that were already null or blank are kept.
    """
    temp_col = unique_column_name(docs, "stripped")
    stripped = col(temp_col)
    return (
        strip_boilerplate(docs, host, max_ratio, min_pages, temp_col)
        .filter((stripped["n_dropped"] == 0) | stripped["text"].rlike(r"\S"))
        .withColumn("text", stripped["text"])
        .drop(temp_col)
    )
