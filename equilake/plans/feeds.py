"""Queries over landed payloads and dividend feeds, splits, and the adjusted history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.functions.dates import parse_local_dates as parse_dates
from equilake.functions.money import parse_money as parse_amounts
from equilake.operators import bars as B
from equilake.operators import dividends as D
from equilake.operators import portfolio as P
from equilake.operators import securities as S
from equilake.operators import splits as SP
from equilake.operators.quality import freshness_check as freshness
from equilake.plans import base
from equilake.plans.history import CANONICAL_CTE, CLEAN_BARS_CTE, ENRICHED_CTE, MASTER_CTE, RENAMES_CTE, _with
from equilake.session import cut_lineage
from equilake.sources import payloads as PL
from equilake.sources.html import html_dividends as extract_html
from equilake.sources.reference import KINDS, typed_reference
from equilake.sources.tables import read_table


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payloads")


# ---- payload sources ---------------------------------------------------------------------

# Reference SQL (DuckDB dialect) for block-shaped responses of one kind: the
# latest fetch of each page; per request, the block with most records on the
# lowest page (names with a dot ignored, a tie to the later key); one row per
# record of that block on every page; requests with nested values dropped.
PAYLOAD_ROWS_CTE = """
pl_pages AS (
  SELECT request_key, page, CAST(body AS JSON) AS j FROM (
    SELECT request_key, page, body,
           row_number() OVER (PARTITION BY kind, request_key, page ORDER BY fetched_at DESC, body DESC) AS rn
    FROM payloads WHERE kind = '{kind}' AND json_valid(body)) p
  WHERE rn = 1 AND json_type(CAST(body AS JSON)) = 'OBJECT'
    AND list_bool_and(list_transform(json_keys(CAST(body AS JSON)),
          lambda k: json_type(CAST(body AS JSON), '$."' || k || '"') = 'ARRAY'))
),
pl_first AS (
  SELECT request_key, j FROM (
    SELECT request_key, j, row_number() OVER (PARTITION BY request_key ORDER BY page) AS rn FROM pl_pages) f
  WHERE rn = 1
),
pl_keys AS (
  SELECT request_key, i AS kpos, json_keys(j)[i] AS block,
         json_array_length(j, '$."' || json_keys(j)[i] || '"') AS n
  FROM (SELECT request_key, j, unnest(range(1, len(json_keys(j)) + 1)) AS i FROM pl_first) k
),
pl_block AS (
  SELECT request_key, block FROM (
    SELECT request_key, block, row_number() OVER (PARTITION BY request_key ORDER BY n DESC, kpos DESC) AS rn
    FROM pl_keys WHERE NOT contains(block, '.')) b
  WHERE rn = 1
),
pl_records AS (
  SELECT request_key, page, block, CAST(i AS INTEGER) AS pos, j -> ('$."' || block || '"[' || i || ']') AS e
  FROM (SELECT p.request_key, p.page, b.block, p.j,
               unnest(range(0, CAST(coalesce(json_array_length(p.j, '$."' || b.block || '"'), 0) AS BIGINT))) AS i
        FROM pl_pages p JOIN pl_block b USING (request_key)) r
),
pl_flat AS (
  SELECT * FROM pl_records WHERE request_key NOT IN (
    SELECT request_key FROM pl_records
    WHERE list_bool_or(list_transform(json_keys(e), lambda k: json_type(e, '$."' || k || '"') IN ('OBJECT', 'ARRAY'))))
)"""

INDEX_HISTORY_SQL = "WITH " + PAYLOAD_ROWS_CTE.format(kind="index") + """,
typed AS (
  SELECT CAST(try_strptime(e->>'$.TRADEDATE', '%Y-%m-%d') AS DATE) AS trade_date,
         TRY_CAST(e->>'$.CLOSE' AS DOUBLE) AS close, page
  FROM pl_flat WHERE e->>'$.SECID' = 'ZXMAIN'
)
SELECT trade_date, close FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY page DESC) AS rn FROM typed WHERE trade_date IS NOT NULL) t
WHERE rn = 1"""

CANDLE_SESSIONS_SQL = "WITH " + PAYLOAD_ROWS_CTE.format(kind="candles") + """
SELECT DISTINCT trade_date FROM (
  SELECT CAST(try_strptime(substr(e->>'$.begin', 1, 10), '%Y-%m-%d') AS DATE) AS trade_date FROM pl_flat) d
WHERE trade_date IS NOT NULL AND isodow(trade_date) <= 5"""

COVERAGE_GAPS_SQL = _with(PAYLOAD_ROWS_CTE.format(kind="candles"), CLEAN_BARS_CTE) + """
, sessions AS (
  SELECT DISTINCT trade_date FROM (
    SELECT CAST(try_strptime(substr(e->>'$.begin', 1, 10), '%Y-%m-%d') AS DATE) AS trade_date FROM pl_flat) d
  WHERE trade_date IS NOT NULL AND isodow(trade_date) <= 5
)
SELECT s.trade_date FROM sessions s
WHERE s.trade_date <> DATE '2024-12-31'
  AND NOT EXISTS (SELECT 1 FROM clean_bars b WHERE b.trade_date = s.trade_date)"""


def _xml_attr_sql(name: str) -> str:
    """An attribute of the row element ``r`` as unescaped text (null when absent)."""
    raw = f"""nullif(regexp_extract(r, '\\s{name}="([^"]*)"', 1), '')"""
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''"), ("&amp;", "&")):
        raw = f"replace({raw}, '{entity}', '{char}')"
    return raw


# The XML catalogue read with RE2 patterns: every row element of the latest
# fetch of each page, its attributes unescaped; dates as ISO texts.
INDEX_CATALOG_SQL = f"""
WITH cat_pages AS (
  SELECT body FROM (
    SELECT body, row_number() OVER (PARTITION BY kind, request_key, page ORDER BY fetched_at DESC, body DESC) AS rn
    FROM payloads WHERE kind = 'index_catalog') p
  WHERE rn = 1
),
cat_rows AS (SELECT unnest(regexp_extract_all(body, '<row\\b[^>]*>', 0)) AS r FROM cat_pages)
SELECT {_xml_attr_sql("indexid")} AS index_id, {_xml_attr_sql("shortname")} AS short_name,
       CAST(try_strptime({_xml_attr_sql("from")}, '%Y-%m-%d') AS DATE) AS valid_from,
       CAST(try_strptime({_xml_attr_sql("till")}, '%Y-%m-%d') AS DATE) AS valid_to
FROM cat_rows"""

QUOTES_INGEST_SQL = """
SELECT ticker, board, try_strptime(update_time, '%Y-%m-%d %H:%M:%S') AS update_time, received_at,
       last, bid, offer, market_price
FROM quote_updates WHERE board IN ('TQBR', 'TQTF')"""


def payload_rows(spark: SparkSession, root: str, kind: str = "candles") -> DataFrame:
    """Records of one kind of block-shaped exchange response."""
    return PL.payload_rows(_payloads(spark, root), kind)


def candle_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays on which any probe ticker traded."""
    return PL.candle_sessions(_payloads(spark, root))


def index_history(spark: SparkSession, root: str, index_id: str = "ZXMAIN") -> DataFrame:
    """Daily closing level of the benchmark index."""
    return PL.index_history(_payloads(spark, root), index_id)


def index_catalog(spark: SparkSession, root: str) -> DataFrame:
    """All indices of the XML catalogue with their life spans."""
    return PL.index_catalog(_payloads(spark, root))


def reference_table(spark: SparkSession, root: str) -> DataFrame:
    """All landed reference responses as field maps: code lists, listings, ticker changes, splits, index weights."""
    landed = _payloads(spark, root).unionByName(read_table(spark, root, "reference_payloads"))
    return PL.reference_table(landed, (*PL.REFERENCE_KINDS, *KINDS))


def quotes_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Quote updates of the main boards."""
    return P.quotes_ingest(read_table(spark, root, "quote_updates"))


def coverage_gaps(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Sessions seen in probe candles but missing from the stored bars."""
    return B.coverage_gaps(PL.candle_sessions(_payloads(spark, root)), base.clean(spark, root), as_of)


# ---- feeds -------------------------------------------------------------------------------

# Reference SQL (DuckDB dialect) for feed A: the latest fetch of each page,
# documents without displayOptions, the head payout at pos 0 and the earlier
# payouts at pos 1, 2, ...; then the cleaned and de-duplicated feed.
FEED_A_CTE = """
feed_a_pages AS (
  SELECT body FROM (
    SELECT body, row_number() OVER (PARTITION BY kind, request_key, page ORDER BY fetched_at DESC, body DESC) AS rn
    FROM payloads WHERE kind = 'feed_a') p
  WHERE rn = 1
),
feed_a_docs AS (
  SELECT CAST(body AS JSON) AS j FROM feed_a_pages
  WHERE NOT list_contains(json_keys(CAST(body AS JSON)), 'displayOptions')
),
feed_a_entries AS (
  SELECT j, j AS e, 0 AS pos FROM feed_a_docs WHERE j->>'$.exDividendDate' IS NOT NULL
  UNION ALL
  SELECT j, json_extract(j, '$.previousDividends[' || i || ']') AS e, i + 1 AS pos
  FROM (SELECT j, unnest(range(0, CAST(coalesce(json_array_length(j, '$.previousDividends'), 0) AS BIGINT))) AS i
        FROM feed_a_docs) x
),
nested AS (
  SELECT j->>'$.isinCode' AS isin, j->>'$.securCode' AS ticker, CAST(pos AS INTEGER) AS pos,
         e->>'$.securityName' AS name,
         TRY_CAST(split_part(e->>'$.exDividendDate', 'T', 1) AS DATE) AS last_buy_date,
         TRY_CAST(split_part(e->>'$.recordDate', 'T', 1) AS DATE) AS record_date,
         TRY_CAST(e->>'$.size' AS DOUBLE) AS amount, TRY_CAST(e->>'$.closingPrice' AS DOUBLE) AS close,
         TRY_CAST(e->>'$.rate' AS DOUBLE) AS yield, e->>'$.currency' AS currency
  FROM feed_a_entries
)"""
NESTED_DIVIDENDS_SQL = _with(FEED_A_CTE) + "SELECT * FROM nested"
DEDUPED_CTE = """
ok AS (
  SELECT * FROM nested
  WHERE amount IS NOT NULL AND amount <> 0 AND close IS NOT NULL AND close <> 0 AND last_buy_date IS NOT NULL
),
first_seen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY isin, record_date, amount
                                 ORDER BY pos NULLS FIRST, ticker NULLS FIRST, last_buy_date NULLS FIRST,
                                          close NULLS FIRST, currency NULLS FIRST) AS rn
    FROM ok) f
  WHERE rn = 1
),
deduped AS (
  SELECT isin, ticker, last_buy_date, record_date, close, currency, sum(amount) AS amount
  FROM first_seen GROUP BY isin, ticker, last_buy_date, record_date, close, currency
)"""
DEDUPE_DIVIDENDS_SQL = _with(FEED_A_CTE, DEDUPED_CTE) + "SELECT * FROM deduped"


# Reference SQL (DuckDB dialect) for feed B: the latest fetch of each page, one
# row per dividends element, dates as UTC timestamps, the lookback from the
# as-of date; then decoded money and the entries of main-board instruments.
FEED_B_CTE = """
feed_b_pages AS (
  SELECT request_key, body FROM (
    SELECT request_key, body,
           row_number() OVER (PARTITION BY kind, request_key, page ORDER BY fetched_at DESC, body DESC) AS rn
    FROM payloads WHERE kind = 'feed_b') p
  WHERE rn = 1
),
feed_b_entries AS (
  SELECT request_key AS instrument_id, i AS pos, json_extract(CAST(body AS JSON), '$.dividends[' || i || ']') AS e
  FROM (SELECT request_key, body,
               unnest(range(0, CAST(coalesce(json_array_length(CAST(body AS JSON), '$.dividends'), 0) AS BIGINT))) AS i
        FROM feed_b_pages) x
),
broker0 AS (
  SELECT instrument_id, CAST(pos AS INTEGER) AS pos, e->>'$.dividend_net.currency' AS currency,
         TRY_CAST(e->>'$.dividend_net.units' AS BIGINT) AS amount_units,
         TRY_CAST(e->>'$.dividend_net.nano' AS INTEGER) AS amount_nano,
         TRY_CAST(e->>'$.close_price.units' AS BIGINT) AS close_units,
         TRY_CAST(e->>'$.close_price.nano' AS INTEGER) AS close_nano,
         try_strptime(regexp_replace(e->>'$.payment_date', 'Z$', ''), '%Y-%m-%dT%H:%M:%S') AS payment_date,
         try_strptime(regexp_replace(e->>'$.declared_date', 'Z$', ''), '%Y-%m-%dT%H:%M:%S') AS declared_date,
         try_strptime(regexp_replace(e->>'$.last_buy_date', 'Z$', ''), '%Y-%m-%dT%H:%M:%S') AS last_buy_date,
         try_strptime(regexp_replace(e->>'$.record_date', 'Z$', ''), '%Y-%m-%dT%H:%M:%S') AS record_date
  FROM feed_b_entries
),
broker AS (
  SELECT * FROM broker0
  WHERE declared_date IS NULL OR declared_date >= TIMESTAMP '2024-12-31' - INTERVAL 10950 DAY
),
decoded AS (
  SELECT *, amount_units + amount_nano / 1e9 AS amount, close_units + close_nano / 1e9 AS close FROM broker
)"""
BROKER_DIVIDENDS_SQL = _with(FEED_B_CTE) + "SELECT * FROM broker"
DECODE_UNITS_NANO_SQL = _with(FEED_B_CTE) + "SELECT instrument_id, pos, amount, close FROM decoded"
LISTED_CTE = """
listed_inst AS (SELECT DISTINCT instrument_id, ticker, isin FROM instruments WHERE board = 'TQBR'),
listed AS (
  SELECT d.instrument_id, d.pos, l.ticker, l.isin, CAST(d.last_buy_date AS DATE) AS last_buy_date,
         d.amount, d.close, d.currency
  FROM decoded d JOIN listed_inst l ON d.instrument_id = l.instrument_id
  WHERE d.currency IS DISTINCT FROM 'usd' AND d.amount IS DISTINCT FROM 0 AND d.close IS DISTINCT FROM 0
)"""
LISTED_DIVIDENDS_SQL = _with(FEED_B_CTE, LISTED_CTE) + "SELECT * FROM listed"


def nested_dividends(spark: SparkSession, root: str) -> DataFrame:
    """Feed A rows."""
    return PL.nested_dividends(_payloads(spark, root))


def broker_dividends(spark: SparkSession, root: str) -> DataFrame:
    """Feed B rows with fixed-point money."""
    return PL.broker_dividends(_payloads(spark, root))


def decode_units_nano(spark: SparkSession, root: str) -> DataFrame:
    """Feed B amounts and closes as doubles."""
    return D.decoded_broker(PL.broker_dividends(_payloads(spark, root))).select("instrument_id", "pos", "amount", "close")


# Reference SQL (DuckDB dialect, RE2 patterns) for feed C: the latest page per
# ticker, the first table with exactly the dividend class, its rows after the
# header with three or more cells, cell texts without tags and with white space
# (Unicode included) collapsed; pages without a three-date row dropped. Dates
# are 'D month [YYYY]' with Russian genitive month names, 2024 when no year.
_WS = r"[\s\x{0B}\x{85}\p{Z}]+"


def _cell_sql(x: str) -> str:
    return (f"trim(regexp_replace(replace(replace(regexp_replace({x}, '<[^>]+>', ' ', 'g'), '&nbsp;', ' '), "
            f"'&amp;', '&'), '{_WS}', ' ', 'g'))")


_RU_DATE = r"(?i)(\d{1,2})\s+(января|февраля|марта|апреля|мая|июня|июля|августа|сентября|октября|ноября|декабря)(?:\s+(\d{4}))?"
_RU_MONTHS = "['января', 'февраля', 'марта', 'апреля', 'мая', 'июня', 'июля', 'августа', 'сентября', 'октября', 'ноября', 'декабря']"
FEED_C_CTE = f"""
c_latest AS (
  SELECT ticker, html FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, html DESC) AS rn FROM feed_c_pages) p
  WHERE rn = 1
),
c_rows AS (
  SELECT ticker, regexp_extract_all(regexp_extract(html,
           '(?s)<table[^>]*\\bclass\\s*=\\s*"table pd-4-rem table-hover text-secondary text-center"[^>]*>(.*?)</table>', 1),
           '(?s)<tr[^>]*>(.*?)</tr>', 1) AS trs
  FROM c_latest
),
c_cells AS (
  SELECT ticker, CAST(i - 2 AS INTEGER) AS pos, regexp_extract_all(trs[i], '(?s)<t[dh][^>]*>(.*?)</t[dh]>', 1) AS cells
  FROM (SELECT ticker, trs, unnest(range(2, len(trs) + 1)) AS i FROM c_rows) r
),
c_out AS (
  SELECT ticker, pos, regexp_replace({_cell_sql("cells[1]")}, '^\\S+\\s*', '') AS name,
         {_cell_sql("cells[2]")} AS dates_text, {_cell_sql("cells[3]")} AS amount_text
  FROM c_cells WHERE len(cells) >= 3
),
c_html AS (
  SELECT ticker, pos, name, dates_text, amount_text FROM c_out
  WHERE ticker IN (SELECT ticker FROM c_out WHERE len(regexp_extract_all(dates_text, '{_RU_DATE}', 0)) = 3)
),
c_parts AS (
  SELECT *, len(regexp_extract_all(dates_text, '{_RU_DATE}', 0)) AS n_dates,
         regexp_extract_all(dates_text, '{_RU_DATE}', 1) AS days,
         regexp_extract_all(dates_text, '{_RU_DATE}', 2) AS months,
         regexp_extract_all(dates_text, '{_RU_DATE}', 3) AS years
  FROM c_html
),
c_dates0 AS (
  SELECT ticker, pos, n_dates,
         CAST(try_strptime(coalesce(nullif(years[1], ''), '2024') || '-' || list_position({_RU_MONTHS}, lower(months[1])) || '-' || days[1], '%Y-%m-%d') AS DATE) AS d1,
         CAST(try_strptime(coalesce(nullif(years[2], ''), '2024') || '-' || list_position({_RU_MONTHS}, lower(months[2])) || '-' || days[2], '%Y-%m-%d') AS DATE) AS d2,
         CAST(try_strptime(coalesce(nullif(years[3], ''), '2024') || '-' || list_position({_RU_MONTHS}, lower(months[3])) || '-' || days[3], '%Y-%m-%d') AS DATE) AS d3
  FROM c_parts
),
c_dates AS (
  SELECT ticker, pos, ok, CASE WHEN ok THEN d1 END AS record_date, CASE WHEN ok THEN d2 END AS ex_date,
         CASE WHEN ok THEN d3 END AS registry_date
  FROM (SELECT *, coalesce(n_dates = 3 AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL, false) AS ok
        FROM c_dates0) x
),
c_money AS (
  SELECT ticker, pos,
         CASE WHEN contains(t, '$') THEN 'USD' WHEN contains(t, '€') THEN 'EUR' ELSE 'RUB' END AS currency,
         CASE WHEN regexp_extract(t, '(\\d+(?:[.,]\\d+)?)', 1) <> ''
              THEN TRY_CAST(replace(regexp_extract(t, '(\\d+(?:[.,]\\d+)?)', 1), ',', '.') AS DOUBLE) END AS amount
  FROM (SELECT ticker, pos, regexp_replace(amount_text, '{_WS}', '', 'g') AS t FROM c_html) m
)"""
FEED_C_CTE += """,
c_ok AS (
  SELECT d.ticker, d.pos, d.record_date, d.ex_date, d.registry_date, m.currency, m.amount
  FROM c_dates d JOIN c_money m ON d.ticker = m.ticker AND d.pos = m.pos WHERE d.ok
),
c_fx AS (
  SELECT c.*, CASE WHEN c.currency = 'RUB' THEN c.amount ELSE c.amount * r.rate END AS amount_rub
  FROM c_ok c LEFT JOIN (SELECT DISTINCT currency, rate_date, rate FROM fx_rates) r
    ON r.currency = c.currency AND r.rate_date = c.ex_date
)"""
HTML_DIVIDENDS_SQL = _with(FEED_C_CTE) + "SELECT * FROM c_html"
FX_CONVERT_SQL = _with(FEED_C_CTE) + "SELECT ticker, pos, ex_date, currency, amount_rub FROM c_fx"
PARSE_LOCAL_DATES_SQL = _with(FEED_C_CTE) + "SELECT ticker, pos, record_date, ex_date, registry_date, ok FROM c_dates"
PARSE_MONEY_SQL = _with(FEED_C_CTE) + "SELECT * FROM c_money"


def html_dividends(spark: SparkSession, root: str) -> DataFrame:
    """Feed C rows extracted from the landed pages."""
    return extract_html(read_table(spark, root, "feed_c_pages"))


def parse_local_dates(spark: SparkSession, root: str, default_year: int = 2024) -> DataFrame:
    """Record, ex and registry dates of feed C rows."""
    rows = extract_html(read_table(spark, root, "feed_c_pages"))
    return parse_dates(rows, default_year=default_year).select(
        "ticker", "pos", "record_date", "ex_date", "registry_date", "ok"
    )


def parse_money(spark: SparkSession, root: str) -> DataFrame:
    """Currency and amount of feed C rows."""
    return parse_amounts(extract_html(read_table(spark, root, "feed_c_pages"))).select("ticker", "pos", "currency", "amount")


def feed_c(spark: SparkSession, root: str, default_year: int = 2024) -> DataFrame:
    rows = extract_html(read_table(spark, root, "feed_c_pages"))
    parsed = parse_amounts(parse_dates(rows, default_year=default_year))
    return parsed.filter(F.col("ok"))


def dedupe_dividends(spark: SparkSession, root: str) -> DataFrame:
    """Feed A without empty rows, restatements and split tranches."""
    return D.dedupe_dividends(PL.nested_dividends(_payloads(spark, root)))


def sum_tranches(spark: SparkSession, root: str) -> DataFrame:
    """Tranches of one payout added up in feeds B and C."""
    return D.sum_tranches(PL.broker_dividends(_payloads(spark, root)), feed_c(spark, root))


def listed_dividends(spark: SparkSession, root: str) -> DataFrame:
    """Feed B dividends of main-board listed shares."""
    return D.listed_dividends(PL.broker_dividends(_payloads(spark, root)), read_table(spark, root, "instruments"))


def fx_convert(spark: SparkSession, root: str) -> DataFrame:
    """Feed C amounts in roubles at the ex-date rate."""
    return D.fx_convert(feed_c(spark, root), read_table(spark, root, "fx_rates")).select(
        "ticker", "pos", "ex_date", "currency", "amount_rub"
    )


def _feeds_ab(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    pay = _payloads(spark, root)
    a = D.dedupe_dividends(PL.nested_dividends(pay))
    b = D.listed_dividends(PL.broker_dividends(pay), read_table(spark, root, "instruments"))
    return a, b


def harmonize_dividends(spark: SparkSession, root: str) -> DataFrame:
    """The three feeds in one long shape, rounded and summed (feed C in its own currency)."""
    a, b = _feeds_ab(spark, root)
    return D.harmonize_dividends(a, b, feed_c(spark, root))


def harmonized_converted(spark: SparkSession, root: str) -> DataFrame:
    """Harmonised feeds with feed C converted to roubles first."""
    a, b = _feeds_ab(spark, root)
    c = D.fx_convert(feed_c(spark, root), read_table(spark, root, "fx_rates"))
    return D.harmonize_dividends(a, b, c, c_amount="amount_rub")


# ---- splits and adjusted panel -----------------------------------------------------------

class AdjustmentChain:
    """The history build with each shared intermediate computed once.

    The enriched bars and the split-adjusted panel each feed several branches
    (renames and the canonical join; feed verification, ex-date alignment and
    the final adjustment), and so do the small harmonised feed table and the
    consensus table (pair agreement and the lagged match), so these four are
    materialised in the shared checkpoint folder. Everything else stays one
    lazy plan. ``bars`` and ``master`` replace the landed bars and securities,
    for a history that is kept in a store. Late reports of a dividend are
    matched by the days between two dates in column ``matched_by``.
    """

    def __init__(self, spark: SparkSession, root: str, bars: DataFrame | None = None, master: DataFrame | None = None,
                 matched_by: str = "last_buy_date"):
        self.spark, self.root = spark, root
        self._bars, self._master, self._matched_by = bars, master, matched_by
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def enriched(self) -> DataFrame:
        return self._get("enriched", self._enrich)

    def _enrich(self) -> DataFrame:
        bars = self._bars if self._bars is not None else base.clean(self.spark, self.root)
        master = self._master if self._master is not None else base.master(self.spark, self.root)
        return cut_lineage(S.enrich_bars(bars, master))

    @property
    def panel(self) -> DataFrame:
        def build():
            bars = self.enriched
            return S.unique_canonical_bars(S.canonical_tickers(bars, S.ticker_renames(bars)))
        return self._get("panel", build)

    @property
    def splits(self) -> DataFrame:
        return self._get("splits", lambda: SP.detect_splits(SP.split_candidates(self.panel)))

    @property
    def adjusted(self) -> DataFrame:
        def build():
            return cut_lineage(D.with_ex_date(SP.split_adjust(self.panel, self.splits)))
        return self._get("adjusted", build)

    @property
    def harmonized(self) -> DataFrame:
        def build():
            a, b = _feeds_ab(self.spark, self.root)
            c = D.fx_convert(feed_c(self.spark, self.root), read_table(self.spark, self.root, "fx_rates"))
            return cut_lineage(D.harmonize_dividends(a, b, c, c_amount="amount_rub"))
        return self._get("harmonized", build)

    def verified(self, feed: str) -> DataFrame:
        return D.verified_dividends(self.harmonized, self.adjusted, feed)

    @property
    def traded_c(self) -> DataFrame:
        return D.traded_day_dividends(self.harmonized.filter(F.col("feed") == "C"), self.adjusted)

    @property
    def aligned(self) -> DataFrame:
        return self._get("aligned", lambda: D.align_dividend_feeds(
            self.adjusted, self.verified("A"), self.verified("B"), self.traded_c))

    @property
    def consensus(self) -> DataFrame:
        return self._get("consensus", lambda: cut_lineage(D.dividend_consensus(self.aligned)))

    @property
    def dividends(self) -> DataFrame:
        return self._get("dividends", lambda: D.reconcile_dividends(self.consensus, by=self._matched_by))

    @property
    def described_history(self) -> DataFrame:
        """The adjusted history with the class and category of each bar's original ticker."""
        return D.dividend_adjust(self.adjusted, self.dividends).select(*HISTORY_COLUMNS, "asset_class", "category")

    @property
    def history(self) -> DataFrame:
        return self.described_history.select(*HISTORY_COLUMNS)


def split_panel(spark: SparkSession, root: str) -> DataFrame:
    """Enriched bars under canonical tickers, one row per (ticker, trade_date)."""
    bars = base.enriched(spark, root)
    return S.unique_canonical_bars(S.canonical_tickers(bars, S.ticker_renames(bars)))


# Reference SQL (DuckDB dialect): canonical bars made unique, equities, then the
# previous bar of the ticker and the price-fit filter; detected splits; and the
# back-adjustment, whose factor is recomputed per bar by a correlated subquery.
SPLIT_CTE = """
uniq AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
                                 ORDER BY shares DESC NULLS LAST, close DESC NULLS LAST, currency DESC NULLS LAST,
                                          num_trades DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                                          low DESC NULLS LAST) AS rn
    FROM canonical) u
  WHERE rn = 1
),
eq AS (
  SELECT ticker, trade_date, CAST(shares AS DOUBLE) AS shares, currency, open, high, low, close,
         CAST(lag(shares) OVER w AS DOUBLE) AS p_shares, lag(currency) OVER w AS p_currency,
         lag(open) OVER w AS p_open, lag(high) OVER w AS p_high, lag(low) OVER w AS p_low, lag(close) OVER w AS p_close
  FROM uniq
  WHERE asset_class = 'Акции'
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
),
cands AS (
  SELECT ticker, trade_date, shares / p_shares AS ratio,
         (abs((p_open / open) / (shares / p_shares) - 1) + abs((p_high / high) / (shares / p_shares) - 1)
          + abs((p_low / low) / (shares / p_shares) - 1) + abs((p_close / close) / (shares / p_shares) - 1)) / 4.0 AS err
  FROM eq
  WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
    AND p_open > 0 AND p_high > 0 AND p_low > 0 AND p_close > 0
    AND shares IS NOT NULL AND shares <> 0 AND p_shares IS NOT NULL AND p_shares <> 0
    AND currency = p_currency
),
splits AS (
  SELECT ticker, trade_date, ratio, 1 / ratio AS split
  FROM cands
  WHERE (ratio > 1.1 OR 1 / ratio > 1.1) AND err < 0.3
    AND (abs(100 * ratio - round(100 * ratio)) < 1e-9
         OR coalesce(abs(ratio / nullif(floor(ratio), 0) - 1) < 1e-9, false)
         OR abs(100 / ratio - round(100 / ratio)) < 1e-9
         OR coalesce(abs((1 / ratio) / nullif(floor(1 / ratio), 0) - 1) < 1e-9, false))
)"""
_SPLIT_BASE = (CLEAN_BARS_CTE, MASTER_CTE, ENRICHED_CTE, RENAMES_CTE, CANONICAL_CTE, SPLIT_CTE)
SPLIT_CANDIDATES_SQL = _with(*_SPLIT_BASE) + "SELECT ticker, trade_date, ratio, err FROM cands"
DETECT_SPLITS_SQL = _with(*_SPLIT_BASE) + "SELECT ticker, trade_date, ratio, split FROM splits"
SPLIT_ADJUSTED_CTE = """
fac AS (
  SELECT u.ticker, u.trade_date, u.open, u.high, u.low, u.close,
         coalesce((SELECT product(s2.split) FROM splits s2
                   WHERE s2.ticker = u.ticker AND s2.trade_date > u.trade_date), 1.0) AS adj_factor,
         coalesce((SELECT s1.split FROM splits s1 WHERE s1.ticker = u.ticker AND s1.trade_date = u.trade_date), 1.0)
           AS split
  FROM uniq u
),
split_adjusted AS (
  SELECT ticker, trade_date, close, open * adj_factor AS adj_open, high * adj_factor AS adj_high,
         low * adj_factor AS adj_low, close * adj_factor AS adj_close, adj_factor, split
  FROM fac
)"""
SPLIT_ADJUST_SQL = _with(*_SPLIT_BASE, SPLIT_ADJUSTED_CTE) + "SELECT * FROM split_adjusted"

_RH4 = "sign({x}) * floor(abs({x}) * 10000.0 + 0.5) / 10000.0"


def split_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Share-count ratio and price fit of each equity bar against the previous one."""
    return SP.split_candidates(split_panel(spark, root))


def detect_splits(spark: SparkSession, root: str) -> DataFrame:
    """Forward and reverse splits confirmed by prices."""
    return SP.detect_splits(SP.split_candidates(split_panel(spark, root)))


def split_adjust(spark: SparkSession, root: str) -> DataFrame:
    """Prices back-adjusted for later splits."""
    return AdjustmentChain(spark, root).adjusted.select(
        "ticker", "trade_date", "close", "adj_open", "adj_high", "adj_low", "adj_close", "adj_factor", "split"
    )


def verified_dividends(spark: SparkSession, root: str, feeds: tuple[str, ...] = ("A", "B")) -> DataFrame:
    """Feed A and B dividends confirmed by the close of the last day to buy."""
    chain = AdjustmentChain(spark, root)
    parts = [chain.verified(f) for f in feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def traded_day_dividends(spark: SparkSession, root: str) -> DataFrame:
    """Feed C dividends whose ex-date is a traded day."""
    return AdjustmentChain(spark, root).traded_c


def align_dividend_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The feeds' amounts side by side on each last-buy bar."""
    return AdjustmentChain(spark, root).aligned


def dividend_consensus(spark: SparkSession, root: str) -> DataFrame:
    """Dividends on which two feeds agree within ten percent."""
    return AdjustmentChain(spark, root).consensus.select("ticker", "last_buy_date", "dividend", "pair")


def lagged_dividend_match(spark: SparkSession, root: str) -> DataFrame:
    """Open dividends matched by another feed's equal amount 1 to 29 days earlier."""
    return D.lagged_dividend_match(AdjustmentChain(spark, root).consensus)


def reconcile_dividends(spark: SparkSession, root: str) -> DataFrame:
    """One accepted dividend per ticker and last day to buy."""
    return AdjustmentChain(spark, root).dividends


def dividend_adjust(spark: SparkSession, root: str) -> DataFrame:
    """Split-adjusted prices further adjusted for feed A dividends (stand-in for the reconciled ones)."""
    stand_in = D.dedupe_dividends(PL.nested_dividends(_payloads(spark, root))).groupBy(
        "ticker", "last_buy_date"
    ).agg(F.sum("amount").alias("dividend"))
    out = D.dividend_adjust(AdjustmentChain(spark, root).adjusted, stand_in)
    return out.select("ticker", "trade_date", "dividend", "open_adj", "high_adj", "low_adj", "close_adj")


# Split-adjusted bars back-adjusted for the feed A stand-in dividends: the
# factor (close - dividend) / close multiplied over this and all later bars.
DIVIDEND_ADJUSTED_CTE = """
stand_in AS (
  SELECT ticker, last_buy_date AS trade_date, sum(amount) AS dividend FROM deduped GROUP BY ticker, last_buy_date
),
dj AS (
  SELECT a.*, coalesce(s.dividend, 0.0) AS dividend
  FROM split_adjusted a LEFT JOIN stand_in s ON a.ticker = s.ticker AND a.trade_date = s.trade_date
),
dfac AS (SELECT *, CASE WHEN adj_close <> 0 THEN (adj_close - dividend) / adj_close END AS f FROM dj),
dcum AS (
  SELECT *, product(coalesce(f, 1.0)) OVER (PARTITION BY ticker ORDER BY trade_date DESC
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM dfac
),
div_adjusted AS (
  SELECT ticker, trade_date, dividend,
         CASE WHEN f IS NOT NULL THEN adj_open * cum END AS open_adj,
         CASE WHEN f IS NOT NULL THEN adj_high * cum END AS high_adj,
         CASE WHEN f IS NOT NULL THEN adj_low * cum END AS low_adj,
         CASE WHEN f IS NOT NULL THEN adj_close * cum END AS close_adj
  FROM dcum
)"""
_DIV_BASE = (*_SPLIT_BASE, SPLIT_ADJUSTED_CTE, FEED_A_CTE, DEDUPED_CTE, DIVIDEND_ADJUSTED_CTE)

SUM_TRANCHES_SQL = _with(FEED_B_CTE, FEED_C_CTE) + """
SELECT feed, id, currency, close, date, date2, date3, date4, sum(amount) AS amount, count(*) AS n_rows FROM (
  SELECT 'B' AS feed, instrument_id AS id, currency, close, CAST(last_buy_date AS DATE) AS date,
         CAST(record_date AS DATE) AS date2, CAST(payment_date AS DATE) AS date3, CAST(declared_date AS DATE) AS date4,
         amount
  FROM decoded
  UNION ALL
  SELECT 'C', ticker, currency, CAST(NULL AS DOUBLE), ex_date, record_date, registry_date, CAST(NULL AS DATE), amount
  FROM c_ok) u
GROUP BY feed, id, currency, close, date, date2, date3, date4"""


def _harmonized_sql(c_source: str, c_amount: str) -> str:
    """The three feeds in one long shape, rounded to 4 places and summed."""
    return f"""
harm AS (
  SELECT feed, ticker, date, close, sum(amount) AS amount FROM (
    SELECT 'A' AS feed, ticker, last_buy_date AS date, {_RH4.format(x="close")} AS close,
           {_RH4.format(x="amount")} AS amount FROM deduped
    UNION ALL
    SELECT 'B' AS feed, ticker, last_buy_date AS date, {_RH4.format(x="close")} AS close,
           {_RH4.format(x="amount")} AS amount FROM listed
    UNION ALL
    SELECT 'C' AS feed, ticker, ex_date AS date, CAST(NULL AS DOUBLE) AS close,
           {_RH4.format(x=c_amount)} AS amount FROM {c_source}) u
  GROUP BY feed, ticker, date, close
)"""


HARMONIZE_DIVIDENDS_SQL = _with(FEED_A_CTE, DEDUPED_CTE, FEED_B_CTE, LISTED_CTE, FEED_C_CTE,
                                _harmonized_sql("c_ok", "amount")) + "SELECT * FROM harm"
# Feed A and B rows confirmed by the raw or split-adjusted close of the last
# day to buy within half a percent (amount scaled by the split factor when only
# the raw close matches); feed C rows whose ex-date bar has an adjusted close;
# the three placed side by side on the last-buy bar (C through the next bar),
# then the first agreeing pair of feeds within ten percent.
RECONCILE_CTE = """
checked AS (
  SELECT h.feed, h.ticker, h.date, h.close, h.amount, a.adj_factor,
         CASE WHEN a.close <> 0 THEN abs(h.close - a.close) / a.close END AS d_raw,
         CASE WHEN a.adj_close <> 0 THEN abs(h.close - a.adj_close) / a.adj_close END AS d_adj
  FROM harm h JOIN split_adjusted a ON h.ticker = a.ticker AND h.date = a.trade_date
  WHERE h.feed IN ('A', 'B')
),
verified AS (
  SELECT feed, ticker, date AS last_buy_date,
         CASE WHEN d_adj > 0.005 THEN amount * adj_factor ELSE amount END AS amount, close
  FROM checked WHERE coalesce(d_raw < 0.005, false) OR coalesce(d_adj < 0.005, false)
),
traded AS (
  SELECT ticker, date AS ex_date, amount FROM harm h
  WHERE feed = 'C' AND EXISTS (SELECT 1 FROM split_adjusted a
                               WHERE a.ticker = h.ticker AND a.trade_date = h.date AND a.adj_close IS NOT NULL)
),
nexted AS (
  SELECT ticker, trade_date AS last_buy_date, lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS ex_date
  FROM split_adjusted
),
ab AS (
  SELECT ticker, last_buy_date, sum(CASE WHEN feed = 'A' THEN amount END) AS a,
         sum(CASE WHEN feed = 'B' THEN amount END) AS b
  FROM verified GROUP BY ticker, last_buy_date
),
cc AS (SELECT ticker, ex_date, sum(amount) AS c FROM traded GROUP BY ticker, ex_date),
aligned AS (
  SELECT * FROM (
    SELECT n.ticker, n.last_buy_date, n.ex_date, coalesce(ab.a, 0.0) AS a, coalesce(ab.b, 0.0) AS b,
           coalesce(cc.c, 0.0) AS c
    FROM nexted n LEFT JOIN ab ON ab.ticker = n.ticker AND ab.last_buy_date = n.last_buy_date
    LEFT JOIN cc ON cc.ticker = n.ticker AND cc.ex_date = n.ex_date) x
  WHERE a <> 0 OR b <> 0 OR c <> 0
),
agreement AS (
  SELECT *,
         a <> 0 AND b <> 0 AND coalesce(CASE WHEN a + b <> 0 THEN abs(a - b) / (a + b) END < 0.1, false) AS ag_ab,
         a <> 0 AND c <> 0 AND coalesce(CASE WHEN a + c <> 0 THEN abs(a - c) / (a + c) END < 0.1, false) AS ag_ac,
         b <> 0 AND c <> 0 AND coalesce(CASE WHEN b + c <> 0 THEN abs(b - c) / (b + c) END < 0.1, false) AS ag_bc
  FROM aligned
),
consensus AS (
  SELECT ticker, last_buy_date,
         CASE WHEN ag_ab THEN (a + b) / 2.0 WHEN ag_ac THEN (a + c) / 2.0 WHEN ag_bc THEN (b + c) / 2.0 END AS dividend,
         CASE WHEN ag_ab THEN 'AB' WHEN ag_ac THEN 'AC' WHEN ag_bc THEN 'BC' END AS pair
  FROM agreement
)"""
_RECONCILE_BASE = (*_SPLIT_BASE, SPLIT_ADJUSTED_CTE, FEED_A_CTE, DEDUPED_CTE, FEED_B_CTE, LISTED_CTE, FEED_C_CTE,
                   _harmonized_sql("c_fx", "amount_rub"), RECONCILE_CTE)
VERIFIED_DIVIDENDS_SQL = _with(*_RECONCILE_BASE) + "SELECT * FROM verified"
TRADED_DAY_DIVIDENDS_SQL = _with(*_RECONCILE_BASE) + "SELECT DISTINCT * FROM traded"
ALIGN_DIVIDEND_FEEDS_SQL = _with(*_RECONCILE_BASE) + "SELECT * FROM aligned"
DIVIDEND_CONSENSUS_SQL = _with(*_RECONCILE_BASE) + "SELECT * FROM consensus"
DIVIDEND_ADJUST_SQL = _with(*_DIV_BASE) + "SELECT * FROM div_adjusted"
FRESHNESS_CHECK_SQL = _with(*_DIV_BASE) + """
, both_last AS (
  SELECT (SELECT max(trade_date) FROM clean_bars) AS raw_last,
         (SELECT max(trade_date) FROM div_adjusted WHERE close_adj IS NOT NULL) AS adjusted_last
)
SELECT * FROM both_last WHERE raw_last IS DISTINCT FROM adjusted_last"""


HISTORY_COLUMNS = [
    "ticker", "trade_date", "isin", "original_ticker", "currency", "num_trades", "shares", "open", "high", "low",
    "close", "volume", "value", "market_cap", "split", "adj_factor", "adj_open", "adj_high", "adj_low", "adj_close",
    "dividend", "open_adj", "high_adj", "low_adj", "close_adj",
]


def adjusted_history(spark: SparkSession, root: str) -> DataFrame:
    """The split-, rename- and dividend-adjusted daily history."""
    return AdjustmentChain(spark, root).history


def freshness_check(spark: SparkSession, root: str) -> DataFrame:
    """A row when the adjusted history does not end on the raw history's last date."""
    return freshness(dividend_adjust(spark, root), base.clean(spark, root))


def members_as_of(spark: SparkSession, root: str, index_id: str = "ZXMAIN") -> DataFrame:
    """Constituents and weights (percent) of one index on each of its trading dates.

    A composition holds until the day before the next one.
    """
    records = typed_reference(read_table(spark, root, "reference_payloads"), "index_weights").filter(F.col("indexid") == index_id)
    members = records.filter(F.col("tradedate").isNotNull()).select("tradedate", F.col("secids").alias("ticker"), "weight").distinct()
    reviews = members.select("tradedate").distinct()
    reviews = reviews.withColumn("valid_to", F.date_sub(F.lead("tradedate").over(Window.orderBy("tradedate")), 1))
    spans = members.join(reviews, "tradedate").withColumnRenamed("tradedate", "valid_from")
    dates = PL.index_history(_payloads(spark, root), index_id).select("trade_date")
    return S.members_as_of(spans, dates).select("trade_date", "ticker", "weight", "valid_from", "valid_to")
