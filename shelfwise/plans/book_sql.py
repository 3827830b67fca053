"""DuckDB SQL that states what the book queries return.

Used by the tests as an independent second implementation: the same rules
written once more as plain SQL over the stored tables (registered as views
under their table names).  The text patterns are shared with the Spark
expressions; both Java regex and RE2 read them the same way.
"""

from __future__ import annotations

from itertools import combinations

from shelfwise.functions import text
from shelfwise.schemas import RAW_TEXT_COLUMNS

_NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in text.NA_TOKENS)
_FULLWIDTH = f"'{text.FULLWIDTH_DIGITS}', '{text.ASCII_DIGITS}'"


def na_null(c: str) -> str:
    return f"CASE WHEN {c} IN ({_NA_LIST}) THEN NULL ELSE {c} END"


# The white space characters as concatenated chr() calls.
_WS_SQL = " || ".join(f"chr({ord(ch)})" for ch in text.WHITESPACE_CHARS)


def strip(e: str) -> str:
    return f"trim({e}, {_WS_SQL})"


def number(e: str) -> str:
    s = strip(e)
    return f"CASE WHEN regexp_matches({s}, '{text.NUMBER_PATTERN}') THEN TRY_CAST({s} AS DOUBLE) END"


def votes(e: str) -> str:
    return f"COALESCE(TRY_CAST(trunc({number(e)}) AS BIGINT), 0)"


def year(e: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({e}, '{text.YEAR_PATTERN}', 0), '') AS INTEGER)"


def price(e: str) -> str:
    cleaned = f"translate(replace({e}, ',', ''), {_FULLWIDTH})"
    return f"TRY_CAST(NULLIF(regexp_extract({cleaned}, '{text.PRICE_PATTERN}', 0), '') AS DOUBLE)"


def half_up(c: str, digits: int = 2) -> str:
    unit = 10 ** digits
    s = f"sum(CAST(round({c} * 10000) AS HUGEINT))"
    n = f"count({c})"
    return f"CAST(({s} * {2 * unit} + {n} * 10000) // ({n} * 20000) AS DOUBLE) / {float(unit)}"


def exact_mean(c: str) -> str:
    return f"CAST(sum(CAST(round({c} * 10000) AS HUGEINT)) AS DOUBLE) / (count({c}) * 10000.0)"


def author(e: str) -> str:
    s = strip(e)
    return f"CASE WHEN {s} <> '' AND {s} <> '{text.UNKNOWN_AUTHOR}' THEN {s} END"


# raw: NA tokens as NULL.  flags: one row per raw row with the four rule
# outcomes.  books: the clean table.
CLEAN_BOOKS_CTE = (
    "WITH raw AS (SELECT seq, "
    + ", ".join(f"{na_null(c)} AS {c}" for c in RAW_TEXT_COLUMNS)
    + " FROM books_raw),\n"
    "firsts AS (SELECT min(seq) AS seq FROM raw GROUP BY coalesce(url, title)),\n"
    "flagged AS (SELECT raw.*, firsts.seq IS NOT NULL AS is_first, "
    f"{number('raw.rating')} AS rating_num, {votes('raw.rating_people')} AS votes, "
    f"{strip('raw.title')} AS title_s FROM raw LEFT JOIN firsts ON raw.seq = firsts.seq),\n"
    "flags AS (SELECT *, COALESCE(rating_num BETWEEN 0 AND 10, false) AS rating_ok, "
    "(title IS NULL OR title_s <> '') AS title_ok, votes >= 10 AS votes_ok FROM flagged),\n"
    "books AS (SELECT seq, tag, title_s AS title, author, publisher, "
    f"{year('pub_date')} AS pub_year, {price('price')} AS price, rating_num AS rating, "
    "votes AS rating_people FROM flags WHERE is_first AND rating_ok AND title_ok AND votes_ok)\n"
)

CLEAN_RAW_BOOKS_SQL = CLEAN_BOOKS_CTE + "SELECT * FROM books ORDER BY seq"

DEDUP_FIRST_BOOK_SQL = CLEAN_BOOKS_CTE + (
    "SELECT raw.* FROM raw JOIN firsts USING (seq) ORDER BY seq"
)

KEEP_VALID_RATINGS_SQL = CLEAN_BOOKS_CTE + (
    "SELECT seq, rating_num AS rating FROM flags WHERE rating_ok ORDER BY seq"
)

COERCE_VOTES_SQL = CLEAN_BOOKS_CTE + "SELECT seq, votes AS rating_people FROM flags ORDER BY seq"

EXTRACT_YEAR_SQL = CLEAN_BOOKS_CTE + f"SELECT seq, {year('pub_date')} AS pub_year FROM raw ORDER BY seq"

EXTRACT_PRICE_SQL = CLEAN_BOOKS_CTE + f"SELECT seq, {price('price')} AS price FROM raw ORDER BY seq"

CLEAN_TITLES_SQL = CLEAN_BOOKS_CTE + (
    "SELECT seq, title_s AS title FROM flags WHERE title_ok ORDER BY seq"
)

KEEP_MIN_VOTES_SQL = CLEAN_BOOKS_CTE + (
    "SELECT seq, votes AS rating_people FROM flags WHERE votes_ok ORDER BY seq"
)

CATEGORY_COUNTS_SQL = CLEAN_BOOKS_CTE + (
    "SELECT tag, count(*) AS book_count FROM books GROUP BY tag "
    "ORDER BY book_count DESC, tag NULLS FIRST"
)

CATEGORY_RATING_STATS_SQL = CLEAN_BOOKS_CTE + (
    f"SELECT tag, {half_up('rating')} AS avg_rating, round(max(rating), 2) AS max_rating, "
    "round(min(rating), 2) AS min_rating FROM books GROUP BY tag "
    "ORDER BY avg_rating DESC, tag NULLS FIRST"
)

CATEGORY_MEAN_RATING_SQL = CLEAN_BOOKS_CTE + (
    f"SELECT tag, {exact_mean('rating')} AS avg_rating FROM books WHERE tag IS NOT NULL "
    "GROUP BY tag ORDER BY avg_rating DESC, tag"
)

RATING_BANDS_SQL = CLEAN_BOOKS_CTE + (
    "SELECT CASE WHEN rating >= 9 THEN '9.0-10.0' WHEN rating >= 8 THEN '8.0-8.9' "
    "WHEN rating >= 7 THEN '7.0-7.9' WHEN rating >= 6 THEN '6.0-6.9' ELSE '6.0以下' END "
    "AS rating_range, count(*) AS cnt FROM books GROUP BY 1 ORDER BY rating_range DESC"
)

RATING_BAND_SHARES_SQL = CLEAN_BOOKS_CTE + (
    ", bands AS (SELECT * FROM (VALUES (0, '6.0以下', 0.0, 6.0), (1, '6.0-6.9', 6.0, 7.0), "
    "(2, '7.0-7.9', 7.0, 8.0), (3, '8.0-8.9', 8.0, 9.0), (4, '9.0-10.0', 9.0, 10.0)) "
    "AS t(band_order, rating_range, lo, hi)),\n"
    "counted AS (SELECT band_order, rating_range, (SELECT count(*) FROM books "
    "WHERE rating >= lo AND rating < hi) AS cnt FROM bands)\n"
    "SELECT band_order, rating_range, cnt, CASE WHEN sum(cnt) OVER () > 0 "
    "THEN cnt * 100.0 / sum(cnt) OVER () END AS pct FROM counted ORDER BY band_order"
)

RATING_HISTOGRAM_SQL = CLEAN_BOOKS_CTE + (
    ", mm AS (SELECT CASE WHEN min(rating) = max(rating) THEN min(rating) - 0.5 ELSE min(rating) END AS lo, "
    "CASE WHEN min(rating) = max(rating) THEN max(rating) + 0.5 ELSE max(rating) END AS hi FROM books),\n"
    "edges AS (SELECT b AS bin, lo + b * ((hi - lo) / 30.0) AS bin_lo, "
    "lo + (b + 1) * ((hi - lo) / 30.0) AS bin_hi FROM mm, range(30) r(b))\n"
    "SELECT bin, bin_lo, bin_hi, (SELECT count(*) FROM books WHERE rating >= bin_lo "
    "AND (rating < bin_hi OR bin = 29)) AS cnt FROM edges ORDER BY bin"
)

CATALOG_TOTALS_SQL = CLEAN_BOOKS_CTE + (
    f"SELECT count(*) AS record_count, CASE WHEN count(*) > 0 THEN {exact_mean('rating')} END "
    "AS mean_rating FROM books"
)

YEARLY_STATS_SQL = CLEAN_BOOKS_CTE + (
    f"SELECT pub_year, count(*) AS cnt, {half_up('rating')} AS avg_rating FROM books "
    "WHERE pub_year BETWEEN 1990 AND 2026 GROUP BY pub_year ORDER BY pub_year"
)

YEARLY_TREND_SQL = CLEAN_BOOKS_CTE + (
    f"SELECT pub_year, count(title) AS cnt, {exact_mean('rating')} AS avg_rating FROM books "
    "WHERE pub_year BETWEEN 1990 AND 2026 GROUP BY pub_year ORDER BY pub_year"
)

CATEGORY_YEAR_STATS_SQL = CLEAN_BOOKS_CTE + (
    f"SELECT tag, pub_year, count(*) AS cnt, {half_up('rating')} AS avg_rating FROM books "
    "WHERE pub_year BETWEEN 1990 AND 2026 GROUP BY tag, pub_year ORDER BY tag NULLS FIRST, pub_year"
)

CLEANING_FUNNEL_SQL = CLEAN_BOOKS_CTE + (
    ", c AS (SELECT count(*) AS r0, count(*) FILTER (is_first) AS r1, "
    "count(*) FILTER (is_first AND rating_ok) AS r2, "
    "count(*) FILTER (is_first AND rating_ok AND title_ok) AS r3, "
    "count(*) FILTER (is_first AND rating_ok AND title_ok AND votes_ok) AS r4 FROM flags)\n"
    "SELECT * FROM (SELECT 0 AS step, 'raw' AS stage, r0 AS rows, 0 AS removed FROM c "
    "UNION ALL SELECT 1, 'deduplicated', r1, r0 - r1 FROM c "
    "UNION ALL SELECT 2, 'rated', r2, r1 - r2 FROM c "
    "UNION ALL SELECT 3, 'titled', r3, r2 - r3 FROM c "
    "UNION ALL SELECT 4, 'final', r4, r3 - r4 FROM c) ORDER BY step"
)

CLEANING_FUNNEL_BY_TAG_SQL = CLEAN_BOOKS_CTE + (
    "SELECT tag, count(*) AS raw, count(*) FILTER (is_first) AS deduplicated, "
    "count(*) FILTER (is_first AND rating_ok) AS rated, "
    "count(*) FILTER (is_first AND rating_ok AND title_ok) AS titled, "
    "count(*) FILTER (is_first AND rating_ok AND title_ok AND votes_ok) AS final "
    "FROM flags GROUP BY tag ORDER BY tag NULLS FIRST"
)

REJECTED_BOOKS_SQL = CLEAN_BOOKS_CTE + (
    "SELECT seq, CASE WHEN NOT is_first THEN 'duplicate' WHEN NOT rating_ok THEN 'bad_rating' "
    "WHEN NOT title_ok THEN 'blank_title' ELSE 'few_votes' END AS reason, "
    "tag, title, rating, rating_people, url FROM flags "
    "WHERE NOT (is_first AND rating_ok AND title_ok AND votes_ok) ORDER BY seq"
)

TOP_POPULAR_SQL = CLEAN_BOOKS_CTE + (
    "SELECT CAST(row_number() OVER (ORDER BY rating_people DESC, seq) AS INTEGER) AS rank, "
    "title, author, rating, rating_people FROM books ORDER BY rating_people DESC, seq LIMIT 20"
)

TOP_POPULAR_TITLES_SQL = CLEAN_BOOKS_CTE + (
    "SELECT CAST(row_number() OVER (ORDER BY rating_people DESC, seq) AS INTEGER) AS rank, "
    "title, rating_people FROM books ORDER BY rating_people DESC, seq LIMIT 15"
)

TOP_RATED_SQL = CLEAN_BOOKS_CTE + (
    "SELECT CAST(row_number() OVER (ORDER BY rating DESC, rating_people DESC, seq) AS INTEGER) AS rank, "
    "title, author, rating, rating_people FROM books WHERE rating >= 9 AND rating_people >= 1000 "
    "ORDER BY rating DESC, rating_people DESC, seq LIMIT 20"
)

_AUTHOR_COUNTS = (
    f", named AS (SELECT tag, {author('author')} AS author FROM books),\n"
    "ac AS (SELECT author, count(*) AS cnt FROM named WHERE author IS NOT NULL GROUP BY author),\n"
    "tac AS (SELECT tag, author, count(*) AS cnt FROM named WHERE author IS NOT NULL GROUP BY tag, author)\n"
)

TOP_AUTHORS_SQL = CLEAN_BOOKS_CTE + _AUTHOR_COUNTS + (
    "SELECT CAST(row_number() OVER (ORDER BY cnt DESC, author) AS INTEGER) AS rank, author, cnt "
    "FROM ac ORDER BY cnt DESC, author LIMIT 20"
)

TOP_AUTHORS_BY_TAG_SQL = CLEAN_BOOKS_CTE + _AUTHOR_COUNTS + (
    "SELECT * FROM (SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY cnt DESC, author) "
    "AS INTEGER) AS rank, author, cnt FROM tac) WHERE rank <= 20 ORDER BY tag NULLS FIRST, rank"
)

TOP_POPULAR_BY_TAG_SQL = CLEAN_BOOKS_CTE + (
    "SELECT * FROM (SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY rating_people DESC, "
    "seq) AS INTEGER) AS rank, title, author, rating, rating_people FROM books) WHERE rank <= 20 "
    "ORDER BY tag NULLS FIRST, rank"
)

PRICE_STATS_BY_TAG_SQL = CLEAN_BOOKS_CTE + (
    "SELECT tag, count(*) AS books, count(price) AS priced, min(price) AS min_price, "
    f"quantile_cont(price, 0.5) AS median_price, CASE WHEN count(price) > 0 THEN {exact_mean('price')} END "
    "AS mean_price, max(price) AS max_price FROM books GROUP BY tag ORDER BY tag NULLS FIRST"
)

PREVIEW_BOOKS_SQL = CLEAN_BOOKS_CTE + "SELECT * FROM books ORDER BY seq LIMIT 10"

DUPLICATE_GROUPS_SQL = CLEAN_BOOKS_CTE + (
    "SELECT coalesce(url, title) AS book_key, count(*) AS copies, count(DISTINCT tag) AS tags, "
    "min(seq) AS first_seq, first(tag ORDER BY seq) AS first_tag FROM raw GROUP BY 1 "
    "HAVING count(*) >= 2 ORDER BY first_seq"
)

TAG_OVERLAP_SQL = CLEAN_BOOKS_CTE + (
    ", kt AS (SELECT DISTINCT coalesce(url, title) AS k, tag FROM raw "
    "WHERE tag IS NOT NULL AND coalesce(url, title) IS NOT NULL)\n"
    "SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared FROM kt a JOIN kt b "
    "ON a.k = b.k AND a.tag < b.tag GROUP BY 1, 2 ORDER BY 1, 2"
)

_QUALITY_ROWS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS v FROM books_raw" for c in RAW_TEXT_COLUMNS
)

RAW_FIELD_QUALITY_SQL = (
    f"WITH u AS ({_QUALITY_ROWS}),\n"
    f"f AS (SELECT column_name, v, v IN ({_NA_LIST.split(', ', 1)[1]}) AS na, "
    f"regexp_matches(v, '{text.BLANK_PATTERN}') AS blank FROM u)\n"
    "SELECT column_name, count(*) AS rows, count(*) FILTER (v IS NULL) AS nulls, "
    "count(*) FILTER (na) AS na_tokens, count(*) FILTER (blank) AS blank, "
    "count(DISTINCT v) FILTER (NOT na AND NOT blank) AS distinct_values "
    "FROM f GROUP BY column_name ORDER BY column_name"
)


def _text_profile(c: str) -> str:
    return (
        f"SELECT '{c}' AS column_name, count({c}) AS count, count(DISTINCT {c}) AS unique, "
        f"(SELECT {c} FROM books WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top, "
        f"(SELECT count(*) FROM books WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS freq, "
        "NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, "
        "NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max FROM books"
    )


def _numeric_profile(c: str) -> str:
    return (
        f"SELECT '{c}' AS column_name, count({c}) AS count, NULL::BIGINT AS unique, NULL AS top, "
        f"NULL::BIGINT AS freq, {exact_mean(c)} AS mean, stddev_samp({c}) AS std, "
        f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
        f"quantile_cont({c}, 0.75) AS p75, max({c})::DOUBLE AS max FROM books"
    )


PROFILE_COLUMNS_SQL = CLEAN_BOOKS_CTE + " UNION ALL ".join(
    [_text_profile(c) for c in ("tag", "title", "author", "publisher")]
    + [_numeric_profile(c) for c in ("pub_year", "price", "rating", "rating_people")]
)

_PUBLISHER = f"nullif({strip('publisher')}, '')"

PUBLISHER_COUNTS_SQL = CLEAN_BOOKS_CTE + (
    f"SELECT {_PUBLISHER} AS publisher, count(*) AS book_count, {half_up('rating')} AS avg_rating FROM books "
    f"WHERE {_PUBLISHER} IS NOT NULL GROUP BY 1 HAVING count(*) >= 3 ORDER BY book_count DESC, publisher"
)

AUTHOR_TAG_SPREAD_SQL = CLEAN_BOOKS_CTE + (
    f"SELECT {author('author')} AS author, count(DISTINCT tag) AS tag_count FROM raw WHERE {author('author')} IS NOT NULL "
    "GROUP BY 1 HAVING count(DISTINCT tag) >= 2 ORDER BY tag_count DESC, author"
)

TITLE_TERMS_BY_TAG_SQL = CLEAN_BOOKS_CTE + (
    ", words AS (SELECT seq, tag, lower(unnest(regexp_extract_all(title, '[A-Za-z]+'))) AS term FROM books),\n"
    "runs AS (SELECT seq, tag, unnest(regexp_extract_all(title, '[\\x{4E00}-\\x{9FFF}]+')) AS run FROM books),\n"
    "places AS (SELECT seq, tag, run, unnest(range(1, length(run))) AS i FROM runs),\n"
    "terms AS (SELECT * FROM words UNION SELECT seq, tag, substr(run, i, 2) FROM places)\n"
    "SELECT tag, term, count(*) AS tag_books, CAST(sum(count(*)) OVER (PARTITION BY term) AS BIGINT) AS all_books "
    "FROM terms GROUP BY tag, term"
)


def _mean_rank(c: str) -> str:
    return f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0"


def _rank_correlation(a: str, b: str) -> str:
    ranks = f"SELECT {_mean_rank(a)} AS ra, {_mean_rank(b)} AS rb FROM books WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    return (
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS books, "
        f"CASE WHEN count(DISTINCT ra) > 1 AND count(DISTINCT rb) > 1 THEN corr(ra, rb) END AS correlation FROM ({ranks})"
    )


RANK_CORRELATIONS_SQL = CLEAN_BOOKS_CTE + " UNION ALL ".join(
    _rank_correlation(a, b) for a, b in combinations(("price", "pub_year", "rating", "rating_people"), 2)
)

# Rows of books that have an address or a title.
_KEYED_CTE = CLEAN_BOOKS_CTE + (
    f", keyed AS (SELECT *, coalesce(url, title) AS book_key, {number('rating')} AS r, {votes('rating_people')} AS v "
    f"FROM raw WHERE url IS NOT NULL OR {strip('title')} <> '')\n"
)


def _first_usable(e: str, c: str, usable: str | None = None) -> str:
    return f"arg_min({e}, seq) FILTER (WHERE {usable or e + ' IS NOT NULL'}) AS {c}"


MERGE_BOOK_COPIES_SQL = _KEYED_CTE + (
    "SELECT * FROM (SELECT book_key, " + ", ".join([
        _first_usable(f"nullif({strip('title')}, '')", "title"), _first_usable(f"({author('author')})", "author"),
        _first_usable(f"nullif({strip('publisher')}, '')", "publisher"), _first_usable(year("pub_date"), "pub_year"),
        _first_usable(price("price"), "price"), _first_usable("r", "rating", "r BETWEEN 0 AND 10"),
        _first_usable("v", "rating_people", "v >= 10"),
    ]) + ", coalesce(list_sort(list(DISTINCT tag) FILTER (WHERE tag IS NOT NULL)), []) AS tags, count(*) AS copies "
    "FROM keyed GROUP BY book_key) WHERE rating IS NOT NULL AND rating_people IS NOT NULL"
)

TRACK_BOOK_HISTORY_SQL = _KEYED_CTE + (
    ", seen AS (SELECT book_key, seq, r, v, coalesce(lag((r, v)) OVER w <> (r, v), true) AS starts "
    "FROM keyed WHERE r BETWEEN 0 AND 10 AND v >= 10 WINDOW w AS (PARTITION BY book_key ORDER BY seq)),\n"
    "numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY book_key ORDER BY seq) AS period FROM seen),\n"
    "periods AS (SELECT book_key, min(seq) AS from_seq, any_value(r) AS rating, any_value(v) AS rating_people, "
    "count(*) AS sightings FROM numbered GROUP BY book_key, period)\n"
    "SELECT book_key, from_seq, lead(from_seq) OVER w AS until_seq, rating, rating_people, sightings, "
    "rating_people - lag(rating_people) OVER w AS votes_change FROM periods WINDOW w AS (PARTITION BY book_key ORDER BY from_seq)"
)
