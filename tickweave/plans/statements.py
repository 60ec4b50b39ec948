"""SQL statements (DuckDB dialect) that compute what some jobs return.

They read the capture tables registered as views under their own names
(``messages``, ``feeds``, ``captured_pages``, ``api_responses``) and restate the
job's result without Spark, so the tests can compare the two.  The typing of
displayed numbers and dates is restated once, in ``TYPED_MESSAGES``, and shared
by the statements over typed messages.
"""

from __future__ import annotations

_WS = "[ \\t\\n\\r\\f\\v]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _body(x: str) -> str:
    s = _trim(x)
    s = f"regexp_replace({s}, '^\\((.*)\\)$', '\\1')"
    s = f"regexp_replace({s}, '^\\+', '')"
    s = f"regexp_replace({s}, '%$', '')"
    return f"nullif({s}, '')"


def _marked(s: str) -> str:
    return (f"case when not regexp_matches({s}, '[\\x01\\x02]') "
            f"then translate({s}, group_sep || decimal_sep, chr(1) || chr(2)) end")


def _number(m: str) -> str:
    return (f"case when regexp_full_match({m}, '-?[0-9]{{1,3}}(\\x01[0-9]{{3}})*(\\x02[0-9]+)?') "
            f"then try_cast(replace(replace({m}, chr(1), ''), chr(2), '.') as decimal(18,4)) end")


_ISO = "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)"


def _timestamp(s: str) -> str:
    return (f"case when regexp_full_match({s}, '{_ISO}') "
            f"then try_cast(replace({s}, ',', '.') as timestamptz) end")


def _volume(s: str) -> str:
    shape = "([0-9]+(\\.[0-9]+)?)([KMB]?)"
    num = f"try_cast(regexp_extract({s}, '^{shape}$', 1) as decimal(30,6))"
    unit = f"regexp_extract({s}, '^{shape}$', 3)"
    scale = f"(case {unit} when 'K' then 1000 when 'M' then 1000000 when 'B' then 1000000000 else 1 end)"
    return (f"case when {s} <> '-' and regexp_full_match({s}, '{shape}') "
            f"then try_cast(round({num} * {scale}, 0) as bigint) end")


def _date(s: str) -> str:
    return (f"cast(case date_format when 'd/M/yyyy' then try_strptime({s}, '%d/%m/%Y') "
            f"when 'M/d/yyyy' then try_strptime({s}, '%m/%d/%Y') "
            f"when 'yyyy-MM-dd' then try_strptime({s}, '%Y-%m-%d') end as date)")


def _field(name: str) -> str:
    return f"json_extract_string(value, '$.{name}')"


QUOTE_NUMBERS = {"price": "price", "change": "change", "pct": "percentChange"}
BAR_NUMBERS = {"close": "last", "open": "open", "high": "high", "low": "low", "pct": "percent"}

# Messages with their feed and decoding error, then typed quote and history rows.
TYPED_MESSAGES = f"""
with decoded as (
  select m.topic, m.partition, m."offset", m."timestamp", m.key, m.value, f.instrument, f.kind,
         f.decimal_sep, f.group_sep, f.date_format,
         case when f.kind is null then 'unknown_topic'
              when coalesce(case when json_valid(m.value) then json_type(m.value) end, '') <> 'OBJECT'
              then 'bad_json' end as derr
  from messages m left join (select * from feeds where topic is not null) f on m.topic = f.topic
),
q_text as (
  select topic, partition, "offset", "timestamp", instrument, kind, group_sep, decimal_sep,
         {", ".join(f"{_body(_field(src))} as s_{name}" for name, src in QUOTE_NUMBERS.items())},
         nullif({_trim(_field("datetime"))}, '') as s_ts
  from decoded where kind = 'quote' and derr is null
),
q_marked as (
  select *, {", ".join(f"{_marked('s_' + n)} as m_{n}" for n in QUOTE_NUMBERS)} from q_text
),
q_values as (
  select *, {", ".join(f"{_number('m_' + n)} as {n}" for n in QUOTE_NUMBERS)}, {_timestamp('s_ts')} as ts
  from q_marked
),
typed_quotes as (
  select topic, partition, "offset", "timestamp" as seen_at, "offset" as seq, instrument, ts, price, change, pct,
         case when s_price is not null and price is null then 'bad_number'
              when s_change is not null and change is null then 'bad_number'
              when s_pct is not null and pct is null then 'bad_number'
              when s_ts is not null and ts is null then 'bad_time' end as error
  from q_values
),
quotes_checked as (
  select *, case when error is not null then error when ts is null then 'missing_key'
                 when price is null then 'missing_price' end as reason
  from typed_quotes
),
h_text as (
  select topic, partition, "offset", "timestamp", instrument, kind, group_sep, decimal_sep, date_format,
         nullif({_trim(_field("date"))}, '') as s_day,
         {", ".join(f"{_body(_field(src))} as s_{name}" for name, src in BAR_NUMBERS.items())},
         nullif({_trim(_field("volume"))}, '') as s_volume
  from decoded where kind = 'history' and derr is null
),
h_marked as (
  select *, {", ".join(f"{_marked('s_' + n)} as m_{n}" for n in BAR_NUMBERS)} from h_text
),
h_values as (
  select *, {", ".join(f"{_number('m_' + n)} as {n}" for n in BAR_NUMBERS)}, {_volume('s_volume')} as volume,
         {_date('s_day')} as day
  from h_marked
),
typed_bars as (
  select topic, partition, "offset", "timestamp" as seen_at, "offset" as seq, instrument, day, open, high, low,
         close, volume, pct,
         case when s_day is not null and day is null then 'bad_date'
              when s_close is not null and close is null then 'bad_number'
              when s_open is not null and open is null then 'bad_number'
              when s_high is not null and high is null then 'bad_number'
              when s_low is not null and low is null then 'bad_number'
              when s_volume is not null and s_volume <> '-' and volume is null then 'bad_number'
              when s_pct is not null and pct is null then 'bad_number' end as error
  from h_values
),
bars_checked as (
  select *, case when error is not null then error when day is null then 'missing_key'
                 when close is null then 'missing_price' when high < low then 'high_below_low' end as reason
  from typed_bars
),
latest_bars as (
  select instrument, day,
         arg_max(struct_pack(open := open, high := high, low := low, close := close, volume := volume, pct := pct,
                             seen_at := seen_at, seq := seq),
                 struct_pack(a := seen_at, b := seq, c := close, d := open, e := high, f := low, g := volume,
                             h := pct)) as b
  from bars_checked where reason is null group by instrument, day
),
latest_bar_per_day as (
  select instrument, day, b.open as open, b.high as high, b.low as low, b.close as close, b.volume as volume,
         b.pct as pct, b.seen_at as seen_at, b.seq as seq from latest_bars
),
latest_quotes as (
  select instrument, ts,
         arg_max(struct_pack(price := price, change := change, pct := pct, seen_at := seen_at, seq := seq),
                 struct_pack(a := seen_at, b := seq, c := price, d := change, e := pct)) as q
  from quotes_checked where reason is null group by instrument, ts
),
latest_quote_per_tick as (
  select instrument, ts, q.price as price, q.change as change, q.pct as pct, q.seen_at as seen_at, q.seq as seq
  from latest_quotes
),
quotes_to_daily_bars as (
  select instrument, cast(timezone('UTC', ts) as date) as day, arg_min(price, ts) as open, max(price) as high,
         min(price) as low, arg_max(price, ts) as close, cast(null as bigint) as volume,
         cast(null as decimal(18,4)) as pct, count(*) as quotes, min(ts) as first_ts, max(ts) as last_ts,
         max(seen_at) as seen_at
  from latest_quote_per_tick group by 1, 2
),
merged_bars as (
  select coalesce(h.instrument, l.instrument) as instrument, coalesce(h.day, l.day) as day,
         (h.seen_at is null or (l.instrument is not null and cast(timezone('UTC', h.seen_at) as date) = h.day
                                and l.last_ts > h.seen_at)) as use_live,
         h.open as h_open, h.high as h_high, h.low as h_low, h.close as h_close, h.volume as h_volume,
         l.open as l_open, l.high as l_high, l.low as l_low, l.close as l_close
  from latest_bar_per_day h full join quotes_to_daily_bars l on h.instrument = l.instrument and h.day = l.day
),
merge_history_and_live_bars as (
  select instrument, day,
         case when use_live then l_open else h_open end as open,
         case when use_live then l_high else h_high end as high,
         case when use_live then l_low else h_low end as low,
         case when use_live then l_close else h_close end as close,
         case when use_live then null else h_volume end as volume,
         case when use_live then 'live' else 'history' end as source
  from merged_bars
),
fluct as (
  select *, lag(close) over w as prev_close from merge_history_and_live_bars window w as (partition by instrument order by day)
),
fluctuation_features as (
  select instrument, day, close, cast(close - prev_close as decimal(18,4)) as change,
         case when prev_close <> 0 then cast(close - prev_close as double) / abs(cast(prev_close as double)) end as ret,
         case when close > 0 and prev_close > 0 then ln(cast(close as double) / cast(prev_close as double)) end
           as log_ret,
         cast(high - low as decimal(18,4)) as range, high, low
  from fluct
)
"""


def _typed(select: str) -> str:
    return TYPED_MESSAGES + select


def _typed_with_crawls(select: str) -> str:
    """The same over the running topics and the full history crawls together."""
    both = "from (select * from messages union all by name select * from backfill_messages) m"
    return _typed(select).replace("from messages m", both)


TYPE_QUOTE_RECORDS_SQL = _typed(
    "select topic, partition, \"offset\", instrument, ts, price, change, pct, error from typed_quotes")

TYPE_HISTORY_RECORDS_SQL = _typed(
    "select topic, partition, \"offset\", instrument, day, open, high, low, close, volume, pct, error "
    "from typed_bars")

SPLIT_VALID_BARS_SQL = _typed(
    "select topic, partition, \"offset\", instrument, day, close, reason from bars_checked")

SPLIT_VALID_QUOTES_SQL = _typed(
    "select topic, partition, \"offset\", instrument, ts, price, reason from quotes_checked")

LATEST_BAR_PER_DAY_SQL = _typed("select * from latest_bar_per_day")

LATEST_QUOTE_PER_TICK_SQL = _typed("select * from latest_quote_per_tick")

QUOTES_TO_DAILY_BARS_SQL = _typed("select * from quotes_to_daily_bars")

HOURLY_QUOTE_BARS_SQL = _typed(
    "select instrument, date_trunc('hour', timezone('UTC', ts)) as window_start, arg_min(price, ts) as open, "
    "max(price) as high, min(price) as low, arg_max(price, ts) as close, count(*) as quotes "
    "from latest_quote_per_tick group by 1, 2")

MERGE_HISTORY_AND_LIVE_BARS_SQL = _typed("select * from merge_history_and_live_bars")

FLUCTUATION_FEATURES_SQL = _typed(
    "select instrument, day, close, change, ret, log_ret, range, "
    "lag(ret, 1) over w as ret_lag_1, lag(ret, 2) over w as ret_lag_2, lag(ret, 3) over w as ret_lag_3, "
    "lag(ret, 5) over w as ret_lag_5 from fluctuation_features window w as (partition by instrument order by day)")

CALENDAR_FEATURES_SQL = _typed(
    "select instrument, day, cast(year(day) as int) as year, cast(quarter(day) as int) as quarter, "
    "cast(month(day) as int) as month, cast(weekofyear(day) as int) as iso_week, "
    "cast(isodow(day) - 1 as int) as weekday, "
    "cast(day - lag(day) over (partition by instrument order by day) as int) as gap_days "
    "from merge_history_and_live_bars")

WEEKLY_BARS_SQL = _typed(
    "select instrument, cast(date_trunc('week', day) as date) as week_start, arg_min(open, day) as open, "
    "max(high) as high, min(low) as low, arg_max(close, day) as close, cast(sum(volume) as bigint) as volume, "
    "cast(count(*) as int) as sessions from merge_history_and_live_bars group by 1, 2")

DAILY_TOP_MOVERS_SQL = _typed(
    "select day, rank, instrument, ret from (select day, instrument, ret, cast(row_number() over "
    "(partition by day order by abs(ret) desc, instrument) as int) as rank from fluctuation_features "
    "where ret is not null) where rank <= 5")

RETURN_DISTRIBUTION_MOMENTS_SQL = _typed(
    "select instrument, count(*) as n, avg(ret) as mean, stddev_samp(ret) as sd, "
    "case when count(*) >= 2 and var_pop(ret) > 0 then avg(power(ret - m, 3)) / power(var_pop(ret), 1.5) end "
    "as skewness, "
    "case when count(*) >= 2 and var_pop(ret) > 0 then avg(power(ret - m, 4)) / power(var_pop(ret), 2) - 3 end "
    "as kurtosis "
    "from (select instrument, ret, avg(ret) over (partition by instrument) as m from fluctuation_features "
    "where ret is not null) group by instrument")

QUOTE_HISTORY_RECONCILIATION_SQL = _typed(
    "select h.instrument, h.day, h.close as history_close, l.close as live_close, "
    "cast(l.close - h.close as decimal(18,4)) as diff, "
    "case when h.close <> 0 then cast(l.close - h.close as double) / abs(cast(h.close as double)) end as rel_diff "
    "from latest_bar_per_day h join quotes_to_daily_bars l on h.instrument = l.instrument and h.day = l.day")

BAR_REVISION_AUDIT_SQL = _typed(
    "select instrument, day, count(*) as captures, count(distinct close) as closes, "
    "arg_min(close, struct_pack(a := seen_at, b := \"offset\")) as first_close, "
    "arg_max(close, struct_pack(a := seen_at, b := \"offset\")) as last_close "
    "from (select distinct on (topic, partition, \"offset\") * from bars_checked where reason is null) "
    "group by instrument, day having count(distinct close) > 1")

MISSING_SESSION_GAPS_SQL = _typed(
    "select instrument, gap_start, gap_end, cast(weekdays as int) as weekdays from ("
    "select instrument, d as day, nd, "
    "(select min(x) from (select unnest(generate_series(d + 1, nd - 1, interval 1 day)) as x) "
    " where isodow(x) <= 5)::date as gap_start, "
    "(select max(x) from (select unnest(generate_series(d + 1, nd - 1, interval 1 day)) as x) "
    " where isodow(x) <= 5)::date as gap_end, "
    "(select count(*) from (select unnest(generate_series(d + 1, nd - 1, interval 1 day)) as x) "
    " where isodow(x) <= 5) as weekdays "
    "from (select instrument, day as d, lead(day) over (partition by instrument order by day) as nd "
    "from latest_bar_per_day) where nd is not null and nd - d > 1) where weekdays > 0")

REJECT_REASON_SUMMARY_SQL = _typed(
    "select instrument, kind, day, reason, count(*) as rejected from ("
    "select instrument, kind, cast(timezone('UTC', \"timestamp\") as date) as day, derr as reason from decoded "
    "where derr is not null "
    "union all select instrument, 'quote', cast(timezone('UTC', seen_at) as date), reason from quotes_checked "
    "where reason is not null "
    "union all select instrument, 'history', cast(timezone('UTC', seen_at) as date), reason from bars_checked "
    "where reason is not null) group by all")

MESSAGE_KEY_MISMATCH_SQL = _typed(
    "select topic, partition, \"offset\", key, payload_key from (select topic, partition, \"offset\", key, "
    "case kind when 'quote' then json_extract_string(value, '$.datetime') "
    "when 'history' then json_extract_string(value, '$.date') end as payload_key "
    "from decoded where derr is null) where key is distinct from payload_key")

ROUTE_PAGES_SQL = """
select p.page_id, p.url, f.instrument, f.kind, f.topic, f.start_date, p.fetched_at
from captured_pages p left join feeds f on p.url = f.url
"""

READ_CAPTURED_PAGES_SQL = "select page_id, url, html, fetched_at from captured_pages"

BOARD_CAPTURE_DATE_SQL = """
select p.page_id, strftime(timezone('Asia/Ho_Chi_Minh', p.fetched_at), '%Y-%m-%d') as date
from captured_pages p join feeds f on p.url = f.url where f.kind = 'board'
"""

DUPLICATE_PAGE_CAPTURES_SQL = """
select url, first(page_id order by fetched_at, page_id) as first_page_id, count(*) as copies,
       max(fetched_at) as last_fetched
from captured_pages group by url, html having count(*) >= 2
"""

CONSUME_TOPICS_SQL = """
select topic, partition, "offset", "timestamp", key, value from messages
where topic in (select topic from feeds where topic is not null)
"""

PUBLISH_MESSAGES_SQL = "select topic, key, value from messages"

OFFSET_GAP_AUDIT_SQL = """
with d as (select distinct topic, partition, "offset" from messages),
g as (select topic, partition, lag("offset") over (partition by topic, partition order by "offset") as a,
             "offset" as b from d)
select topic, partition, a + 1 as first_missing, b - 1 as last_missing, b - a - 1 as missing
from g where b - a > 1
"""

MESSAGE_REDELIVERY_AUDIT_SQL = """
select topic, count(*) as rows,
       count(*) - count(distinct struct_pack(p := partition, o := "offset")) as stored_twice,
       count(distinct struct_pack(p := partition, o := "offset")) - count(distinct struct_pack(k := key, v := value))
         as redelivered
from messages group by topic
"""

STALE_FEEDS_SQL = """
with t as (select max("timestamp") as t from messages),
l as (select topic, max("timestamp") as last_seen from messages
      where coalesce(case when json_valid(value) then json_type(value) end, '') = 'OBJECT' group by topic)
select f.url, f.instrument, f.kind, l.last_seen,
       (epoch_us(t.t) - epoch_us(l.last_seen)) / 3.6e9 as hours_behind
from feeds f left join l on f.topic = l.topic, t
where f.topic is not null and (l.last_seen is null or (epoch_us(t.t) - epoch_us(l.last_seen)) / 3.6e9 > 24)
"""

API_POLL_DEDUP_STATS_SQL = """
select instrument, count(*) as polls,
       count(*) filter (where not coalesce(case when json_valid(body) then json_type(body) = 'OBJECT'
                                                 and json_extract_string(body, '$.ok') = 'true' end, false)) as errors,
       count(*) - count(distinct body) as repeats
from api_responses group by instrument
"""

API_QUOTE_INGEST_SQL = f"""
with ok as (
  select response_id, instrument, fetched_at, json_extract_string(body, '$.asOf') as s_ts,
         json_extract_string(body, '$.quote.last') as s_price, json_extract_string(body, '$.quote.open') as s_open,
         json_extract_string(body, '$.quote.high') as s_high, json_extract_string(body, '$.quote.low') as s_low,
         json_extract_string(body, '$.quote.prevClose') as s_prev
  from api_responses
  where coalesce(case when json_valid(body) then json_type(body) = 'OBJECT'
                      and json_extract_string(body, '$.ok') = 'true'
                      and json_type(json_extract(body, '$.quote')) = 'OBJECT' end, false)
),
typed as (
  select response_id, instrument, fetched_at, {_timestamp(_trim('s_ts'))} as ts,
         try_cast(s_price as decimal(18,4)) as price, try_cast(s_open as decimal(18,4)) as open,
         try_cast(s_high as decimal(18,4)) as high, try_cast(s_low as decimal(18,4)) as low,
         try_cast(s_prev as decimal(18,4)) as prev_close
  from ok
)
select instrument, ts, b.price as price, b.open as open, b.high as high, b.low as low, b.prev_close as prev_close,
       b.response_id as response_id
from (select instrument, ts,
             arg_max(struct_pack(price := price, open := open, high := high, low := low, prev_close := prev_close,
                                 response_id := response_id),
                     struct_pack(a := fetched_at, b := response_id, c := price, d := open, e := high, f := low,
                                 g := prev_close)) as b
      from typed where ts is not null and price is not null group by instrument, ts)
"""

BY_QUERY = {
    "type_quote_records": TYPE_QUOTE_RECORDS_SQL,
    "type_history_records": TYPE_HISTORY_RECORDS_SQL,
    "split_valid_bars": SPLIT_VALID_BARS_SQL,
    "split_valid_quotes": SPLIT_VALID_QUOTES_SQL,
    "latest_bar_per_day": LATEST_BAR_PER_DAY_SQL,
    "latest_quote_per_tick": LATEST_QUOTE_PER_TICK_SQL,
    "quotes_to_daily_bars": QUOTES_TO_DAILY_BARS_SQL,
    "hourly_quote_bars": HOURLY_QUOTE_BARS_SQL,
    "merge_history_and_live_bars": MERGE_HISTORY_AND_LIVE_BARS_SQL,
    "fluctuation_features": FLUCTUATION_FEATURES_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "weekly_bars": WEEKLY_BARS_SQL,
    "daily_top_movers": DAILY_TOP_MOVERS_SQL,
    "return_distribution_moments": RETURN_DISTRIBUTION_MOMENTS_SQL,
    "quote_history_reconciliation": QUOTE_HISTORY_RECONCILIATION_SQL,
    "bar_revision_audit": BAR_REVISION_AUDIT_SQL,
    "missing_session_gaps": MISSING_SESSION_GAPS_SQL,
    "reject_reason_summary": REJECT_REASON_SUMMARY_SQL,
    "message_key_mismatch": MESSAGE_KEY_MISMATCH_SQL,
    "route_pages": ROUTE_PAGES_SQL,
    "read_captured_pages": READ_CAPTURED_PAGES_SQL,
    "board_capture_date": BOARD_CAPTURE_DATE_SQL,
    "duplicate_page_captures": DUPLICATE_PAGE_CAPTURES_SQL,
    "consume_topics": CONSUME_TOPICS_SQL,
    "publish_messages": PUBLISH_MESSAGES_SQL,
    "offset_gap_audit": OFFSET_GAP_AUDIT_SQL,
    "message_redelivery_audit": MESSAGE_REDELIVERY_AUDIT_SQL,
    "stale_feeds": STALE_FEEDS_SQL,
}


ROLLING_FEATURES_SQL = _typed(
    "select instrument, day, "
    + ", ".join(
        f"case when count(*) over w{n} = {n} then avg(cast(close as double)) over w{n} end as ma_{n}, "
        f"case when count(*) over w{n} = {n} then min(close) over w{n} end as min_{n}, "
        f"case when count(*) over w{n} = {n} then max(close) over w{n} end as max_{n}, "
        f"case when count(ret) over w{n} = {n} then stddev_samp(ret) over w{n} end as vol_{n}"
        for n in (5, 20))
    + " from fluctuation_features window "
    + ", ".join(f"w{n} as (partition by instrument order by day rows between {n - 1} preceding and current row)"
                for n in (5, 20)))

MONTHLY_TREND_SUMMARY_SQL = _typed(
    "select instrument, month, first_close, last_close, high, low, "
    "case when first_close <> 0 then cast(last_close as double) / cast(first_close as double) - 1 end "
    "as period_ret, vol, case when last_close > first_close then 'up' when last_close < first_close then 'down' "
    "else 'flat' end as direction from ("
    "select instrument, cast(date_trunc('month', day) as date) as month, arg_min(close, day) as first_close, "
    "arg_max(close, day) as last_close, max(high) as high, min(low) as low, "
    "case when count(ret) >= 2 then stddev_samp(ret) end as vol from fluctuation_features group by 1, 2)")

PRICE_SPIKE_FLAGS_SQL = _typed(
    "select instrument, day, ret, ret / sd20 as z from (select instrument, day, ret, "
    "case when count(ret) over w = 20 then stddev_samp(ret) over w end as sd20 from fluctuation_features "
    "window w as (partition by instrument order by day rows between 20 preceding and 1 preceding)) "
    "where sd20 > 0 and abs(ret) > 5 * sd20")

NEW_52_WEEK_HIGHS_SQL = _typed(
    "select instrument, day, close, prior_high from (select instrument, day, close, "
    "case when count(*) over w = 250 then max(close) over w end as prior_high from merge_history_and_live_bars "
    "window w as (partition by instrument order by day rows between 250 preceding and 1 preceding)) "
    "where close > prior_high")

MOVING_AVERAGE_CROSSOVERS_SQL = _typed(
    "select instrument, day, signal, ma50, ma200 from (select *, case when pd <= 0 and dd > 0 then 'golden' "
    "when pd >= 0 and dd < 0 then 'death' end as signal from (select *, ma50 - ma200 as dd, "
    "lag(ma50 - ma200) over (partition by instrument order by day) as pd from (select instrument, day, "
    "case when count(*) over w50 = 50 then avg(cast(close as double)) over w50 end as ma50, "
    "case when count(*) over w200 = 200 then avg(cast(close as double)) over w200 end as ma200 "
    "from merge_history_and_live_bars window "
    "w50 as (partition by instrument order by day rows between 49 preceding and current row), "
    "w200 as (partition by instrument order by day rows between 199 preceding and current row)))) "
    "where signal is not null")

HISTORICAL_VALUE_AT_RISK_SQL = _typed(
    "select instrument, day, var_5 from (select instrument, day, case when count(ret) over w = 250 then "
    "-list_sort(list_filter(list(ret) over w, lambda x: x is not null))[13] end as var_5 from fluctuation_features "
    "window w as (partition by instrument order by day rows between 249 preceding and current row)) "
    "where var_5 is not null")

MAX_DRAWDOWN_BY_YEAR_SQL = _typed(
    "select instrument, cast(y as int) as year, b.dd as max_drawdown, b.p as peak_day, b.t as trough_day from ("
    "select instrument, y, arg_max(struct_pack(dd := dd, p := peak_day, t := day), "
    "struct_pack(a := dd, b := -(day - date '1970-01-01'))) as b from ("
    "select *, 1 - cast(close as double) / cast(pk as double) as dd, "
    "min(day) over (partition by instrument, y, pk) as peak_day from ("
    "select instrument, year(day) as y, day, close, max(close) over (partition by instrument, year(day) "
    "order by day rows between unbounded preceding and current row) as pk from merge_history_and_live_bars "
    "where close > 0)) group by instrument, y)")

_ALIGNED = (
    ", tgt as (select day, close from merge_history_and_live_bars where instrument = 'gold'), "
    "fac as (select instrument as factor, day as fday, close as fclose from merge_history_and_live_bars "
    "where instrument in ('oil', 'dxy', 'spx')), "
    "tf as (select tgt.day, x.factor, tgt.close from tgt cross join (values ('oil'), ('dxy'), ('spx')) x(factor)), "
    "asof_rows as (select tf.day, tf.factor, tf.close, case when fac.fday >= tf.day - 5 then fac.fclose end "
    "as factor_close from tf asof left join fac on tf.factor = fac.factor and tf.day >= fac.fday), "
    "aligned as (select day, factor, close, factor_close, case when lag(factor_close) over w <> 0 then "
    "cast(factor_close as double) / cast(lag(factor_close) over w as double) - 1 end as factor_ret "
    "from asof_rows window w as (partition by factor order by day)), "
    "gold_ret as (select day, ret from fluctuation_features where instrument = 'gold'), "
    "pairs as (select a.day, a.factor, case when a.factor_ret is not null and g.ret is not null then g.ret end as y, "
    "case when a.factor_ret is not null and g.ret is not null then a.factor_ret end as x "
    "from aligned a left join gold_ret g on a.day = g.day) ")

ALIGN_FACTORS_SQL = _typed(_ALIGNED + "select day, factor, close, factor_close, factor_ret from aligned")

FACTOR_INFLUENCE_SQL = _typed(
    _ALIGNED + "select 'gold' as target, factor, count(x) as n, "
    "case when count(x) >= 2 and stddev_samp(y) > 0 and stddev_samp(x) > 0 then "
    "covar_samp(y, x) / (stddev_samp(y) * stddev_samp(x)) end as corr, "
    "case when count(x) >= 2 and var_samp(x) > 0 then covar_samp(y, x) / var_samp(x) end as slope "
    "from pairs group by factor")

ROLLING_FACTOR_CORRELATION_SQL = _typed(
    _ALIGNED + "select day, factor, n, corr from (select day, factor, row_number() over w0 as rn, "
    "count(x) over w as n, case when count(x) over w >= 20 and stddev_samp(y) over w > 0 "
    "and stddev_samp(x) over w > 0 then covar_samp(y, x) over w / (stddev_samp(y) over w * stddev_samp(x) over w) "
    "end as corr from pairs window w0 as (partition by factor order by day), "
    "w as (partition by factor order by day rows between 59 preceding and current row)) where rn >= 60")

LEAD_LAG_CORRELATION_SQL = _typed(
    _ALIGNED + ", shifted as ("
    + " union all ".join(
        f"select a.factor, {k} as lag, g.ret as y, "
        f"{'lag' if k >= 0 else 'lead'}(a.factor_ret, {abs(k)}) over (partition by a.factor order by a.day) as x "
        f"from aligned a left join gold_ret g on a.day = g.day" for k in range(-5, 6))
    + ") select factor, cast(lag as int) as lag, count(case when y is not null then x end) as n, "
    "case when count(case when y is not null then x end) >= 2 "
    "and stddev_samp(case when x is not null then y end) > 0 and stddev_samp(case when y is not null then x end) > 0 "
    "then covar_samp(y, x) / (stddev_samp(case when x is not null then y end) "
    "* stddev_samp(case when y is not null then x end)) end as corr from shifted group by factor, lag")

ROLLING_BETA_SQL = _typed(
    ", spx as (select day, ret as m from fluctuation_features where instrument = 'spx'), "
    "j as (select f.instrument, f.day, case when f.ret is not null and s.m is not null then f.ret end as y, "
    "case when f.ret is not null and s.m is not null then s.m end as x from fluctuation_features f "
    "left join spx s on f.day = s.day where f.instrument <> 'spx') "
    "select instrument, day, n, beta from (select instrument, day, row_number() over w0 as rn, "
    "count(x) over w as n, case when count(x) over w >= 20 and var_samp(x) over w > 0 then "
    "covar_samp(y, x) over w / var_samp(x) over w end as beta from j "
    "window w0 as (partition by instrument order by day), "
    "w as (partition by instrument order by day rows between 59 preceding and current row)) where rn >= 60")

PAIRWISE_RETURN_CORRELATION_SQL = _typed(
    ", r as (select instrument, day, ret from fluctuation_features where ret is not null) "
    "select a.instrument as a, b.instrument as b, count(*) as n, "
    "case when stddev_samp(a.ret) > 0 and stddev_samp(b.ret) > 0 then "
    "covar_samp(a.ret, b.ret) / (stddev_samp(a.ret) * stddev_samp(b.ret)) end as corr "
    "from r a join r b on a.day = b.day and a.instrument < b.instrument group by 1, 2 having count(*) >= 20")

_DEDUP = (
    ", valid_q as (select instrument, ts, price, change, pct, seen_at, seq from quotes_checked where reason is null), "
    "arrivals as (select seen_at, seq, max(ts) as m from valid_q group by 1, 2), "
    "prior as (select seen_at, seq, max(m) over (order by seen_at, seq rows between unbounded preceding "
    "and 1 preceding) as prior_max from arrivals), "
    "firsts as (select instrument, ts, arg_min(struct_pack(price := price, change := change, pct := pct, "
    "seen_at := seen_at, seq := seq), struct_pack(a := seen_at, b := seq, c := price, d := change, e := pct)) "
    "as f from valid_q group by 1, 2), "
    "judged as (select instrument, ts, f.price as price, f.change as change, f.pct as pct, f.seen_at as seen_at, "
    "f.seq as seq, prior_max, (prior_max is null or ts >= prior_max - interval 1 hour) as kept "
    "from firsts join prior on f.seen_at = prior.seen_at and f.seq = prior.seq) ")

DEDUP_QUOTE_STREAM_SQL = _typed(_DEDUP + "select instrument, ts, price, seen_at, seq from judged where kept")

STREAM_CLEAN_QUOTES_SQL = _typed(
    _DEDUP + "select instrument, ts, price, change, pct, seen_at, seq from judged where kept")

LATE_QUOTE_RECOVERY_SQL = _typed(
    _DEDUP + "select instrument, ts, price, seen_at as arrived, "
    "(epoch_us(prior_max) - epoch_us(ts)) / 1e6 as behind from judged where not kept")

STREAMING_DAILY_BARS_SQL = _typed(
    _DEDUP + "select instrument, cast(timezone('UTC', ts) as date) as day, arg_min(price, ts) as open, "
    "max(price) as high, min(price) as low, arg_max(price, ts) as close, count(*) as quotes "
    "from judged where kept group by 1, 2")

EXTRACT_API_QUOTES_SQL = """
select response_id, instrument,
       case when json_valid(body) then json_extract_string(body, '$.asOf') end as ts,
       case when json_valid(body) then json_extract_string(body, '$.quote.last') end as price,
       case when not json_valid(body) or json_type(body) not in ('OBJECT', 'ARRAY') then 'bad_json'
            when coalesce(json_extract_string(body, '$.ok') = 'true', false) and json_type(body) = 'OBJECT'
            then null else 'api_error' end as error
from api_responses
"""

BY_QUERY.update({
    "rolling_features": ROLLING_FEATURES_SQL,
    "monthly_trend_summary": MONTHLY_TREND_SUMMARY_SQL,
    "price_spike_flags": PRICE_SPIKE_FLAGS_SQL,
    "new_52_week_highs": NEW_52_WEEK_HIGHS_SQL,
    "moving_average_crossovers": MOVING_AVERAGE_CROSSOVERS_SQL,
    "historical_value_at_risk": HISTORICAL_VALUE_AT_RISK_SQL,
    "max_drawdown_by_year": MAX_DRAWDOWN_BY_YEAR_SQL,
    "align_factors": ALIGN_FACTORS_SQL,
    "factor_influence": FACTOR_INFLUENCE_SQL,
    "rolling_factor_correlation": ROLLING_FACTOR_CORRELATION_SQL,
    "lead_lag_correlation": LEAD_LAG_CORRELATION_SQL,
    "rolling_beta": ROLLING_BETA_SQL,
    "pairwise_return_correlation": PAIRWISE_RETURN_CORRELATION_SQL,
    "dedup_quote_stream": DEDUP_QUOTE_STREAM_SQL,
    "stream_clean_quotes": STREAM_CLEAN_QUOTES_SQL,
    "late_quote_recovery": LATE_QUOTE_RECOVERY_SQL,
    "streaming_daily_bars": STREAMING_DAILY_BARS_SQL,
})


def _packed(fields) -> str:
    parts = ", ".join(f"case when {_field(n)} is not null then '\"{n}\":' || to_json({_field(n)}) end"
                      for n in fields)
    return f"'{{' || concat_ws(',', {parts}) || '}}'"


DECODE_MESSAGES_SQL = (
    "with decoded as (" + TYPED_MESSAGES.split("with decoded as (", 1)[1].split("),\nq_text", 1)[0] + ") "
    "select topic, partition, \"offset\", instrument, kind, "
    "case when derr is null and kind = 'quote' then "
    + _packed(("price", "change", "percentChange", "datetime")) +
    " when derr is null and kind = 'history' then "
    + _packed(("date", "last", "open", "high", "low", "volume", "percent")) +
    " end as fields_json, derr as error from decoded")

BY_QUERY["decode_messages"] = DECODE_MESSAGES_SQL


_ALL_RAW = ("price", "change", "percentChange", "datetime", "date", "last", "open", "high", "low", "volume",
            "percent", "indice", "time")

# Archive files: one row per array element with its position, or one error row per corrupt file.
ARCHIVE_RECORDS = (
    "with files as (select path, modified_at, case when starts_with(content, chr(65279)) then substr(content, 2) "
    "else content end as c from archive_files), "
    "arrays as (select path, modified_at, json_extract(c, '$[*]') as arr from files "
    "where json_valid(c) and json_type(c) = 'ARRAY'), "
    "elements as (select path, modified_at, generate_subscripts(arr, 1) - 1 as pos, unnest(arr) as elem "
    "from arrays), "
    "records as (select path, modified_at, cast(pos as int) as pos, "
    "case when json_exists(elem, '$.indice') then 'board' when json_exists(elem, '$.price') then 'quote' "
    "else 'history' end as kind, "
    + ", ".join(f"json_extract_string(elem, '$.{n}') as \"{n}\"" for n in _ALL_RAW)
    + ", cast(null as varchar) as error from elements), "
    "corrupt as (select path, modified_at, cast(null as int) as pos, cast(null as varchar) as kind, "
    + ", ".join(f"cast(null as varchar) as \"{n}\"" for n in _ALL_RAW)
    + ", 'corrupt_file' as error from files where trim(c) <> '' "
    "and not coalesce(json_valid(c) and json_type(c) = 'ARRAY', false)), "
    "archive_rows as (select * from records union all select * from corrupt) ")

READ_JSON_ARCHIVE_SQL = (ARCHIVE_RECORDS + "select path, pos, kind, "
                         + ", ".join(f"\"{n}\"" for n in _ALL_RAW) + ", error from archive_rows")

ARCHIVE_TO_BARS_SQL = (
    ARCHIVE_RECORDS + ", h_text as (select r.path, r.pos, r.modified_at, f.instrument, f.start_date, f.group_sep, "
    "f.decimal_sep, f.date_format, "
    f"nullif({_trim('r.date')}, '') as s_day, "
    + ", ".join(f"{_body('r.' + src)} as s_{name}" for name, src in BAR_NUMBERS.items())
    + f", nullif({_trim('r.volume')}, '') as s_volume "
    "from archive_rows r join feeds f on f.kind = 'history' and f.file = regexp_extract(r.path, '[^/]*$') "
    "where r.error is null and r.kind = 'history'), "
    "h_marked as (select *, " + ", ".join(f"{_marked('s_' + n)} as m_{n}" for n in BAR_NUMBERS) + " from h_text), "
    "h_values as (select *, " + ", ".join(f"{_number('m_' + n)} as {n}" for n in BAR_NUMBERS)
    + f", {_volume('s_volume')} as volume, {_date('s_day')} as day from h_marked), "
    "valid as (select * from h_values where day is not null and close is not null "
    "and not (s_day is not null and day is null) "
    + "".join(f"and not (s_{n} is not null and {n} is null) " for n in BAR_NUMBERS)
    + "and not (s_volume is not null and s_volume <> '-' and volume is null) and not coalesce(high < low, false) "
    "and day >= coalesce(start_date, date '2015-01-01')) "
    "select instrument, day, b.open as open, b.high as high, b.low as low, b.close as close, b.volume as volume, "
    "b.pct as pct, b.seen_at as seen_at from (select instrument, day, arg_max(struct_pack(open := open, "
    "high := high, low := low, close := close, volume := volume, pct := pct, seen_at := modified_at), "
    "struct_pack(a := modified_at, b := path, c := pos, d := close, e := open, f := high, g := low, h := volume, "
    "i := pct)) as b from valid group by 1, 2)")

TYPE_BOARD_RECORDS_SQL = (
    ARCHIVE_RECORDS + ", b_text as (select path, pos, indice, ',' as group_sep, '.' as decimal_sep, "
    + ", ".join(f"{_body(src)} as s_{name}" for name, src in
                (("price", "\"last\""), ("high", "high"), ("low", "low"), ("change", "change"), ("pct", "percent")))
    + f", nullif({_trim('time')}, '') as s_ts, nullif({_trim('date')}, '') as s_day "
    "from archive_rows where error is null and kind = 'board'), "
    "b_marked as (select *, " + ", ".join(f"{_marked('s_' + n)} as m_{n}"
                                          for n in ("price", "high", "low", "change", "pct")) + " from b_text), "
    "b_values as (select *, " + ", ".join(f"{_number('m_' + n)} as {n}"
                                          for n in ("price", "high", "low", "change", "pct"))
    + f", {_timestamp('s_ts')} as ts, cast(try_strptime(s_day, '%Y-%m-%d') as date) as capture_day "
    "from b_marked) "
    "select path, pos, indice, i.instrument, ts, capture_day, price, high, low, change, pct, "
    "case " + " ".join(f"when s_{n} is not null and {n} is null then 'bad_number'"
                       for n in ("price", "high", "low", "change", "pct"))
    + " when s_ts is not null and ts is null then 'bad_time' "
    "when s_day is not null and capture_day is null then 'bad_date' end as error "
    "from b_values left join instruments i on i.display_name = indice")

QUOTE_BURST_SESSIONS_SQL = _typed(
    ", flagged as (select *, case when lag(ts) over w is null or ts > lag(ts) over w + interval 10 minute "
    "then 1 else 0 end as starts from latest_quote_per_tick window w as (partition by instrument order by ts)), "
    "numbered as (select *, sum(starts) over (partition by instrument order by ts rows between unbounded "
    "preceding and current row) as sid from flagged) "
    "select instrument, min(ts) as session_start, max(ts) as session_end, count(*) as quotes, "
    "arg_min(price, ts) as first_price, arg_max(price, ts) as last_price from numbered group by instrument, sid")

BARS_DOCUMENT_SYNC_SQL = _typed("select instrument, day, close, seen_at, seq from latest_bar_per_day")

RAW_QUOTE_ARCHIVE_SQL = _typed(
    "select topic, partition, \"offset\", instrument, cast(timezone('UTC', \"timestamp\") as date) as day, "
    + ", ".join(f"json_extract_string(value, '$.{n}') as \"{n}\"" for n in ("price", "change", "percentChange",
                                                                           "datetime"))
    + " from (select distinct on (topic, partition, \"offset\") * from decoded "
    "where kind = 'quote' and derr is null)")

SCALE_FEATURES_SQL = _typed(
    ", stats as (select instrument, count(*) as fit_rows, avg(ret) as ret_mean, stddev_samp(ret) as ret_sd, "
    "avg(cast(range as double)) as range_mean, stddev_samp(cast(range as double)) as range_sd "
    "from fluctuation_features where day < date '2023-01-01' group by instrument) "
    "select f.instrument, f.day, "
    "case when f.ret is null or s.fit_rows is null then null when s.ret_sd is null or s.ret_sd = 0 then 0.0 "
    "else (f.ret - s.ret_mean) / s.ret_sd end as z_ret, "
    "case when f.range is null or s.fit_rows is null then null when s.range_sd is null or s.range_sd = 0 "
    "then 0.0 else (cast(f.range as double) - s.range_mean) / s.range_sd end as z_range "
    "from fluctuation_features f left join stats s on f.instrument = s.instrument")

BY_QUERY.update({
    "quote_burst_sessions": QUOTE_BURST_SESSIONS_SQL,
    "bars_document_sync": BARS_DOCUMENT_SYNC_SQL,
    "raw_quote_archive": RAW_QUOTE_ARCHIVE_SQL,
    "scale_features": SCALE_FEATURES_SQL,
})


TRAINING_SET_SQL = _typed_with_crawls(
    _ALIGNED + ", g as (select day, close, ret, lag(ret, 1) over w as ret_lag_1, "
    "case when count(ret) over w5 = 5 then stddev_samp(ret) over w5 end as vol_5, "
    "lead(day) over w as label_day, lead(close) over w as label_close from fluctuation_features "
    "where instrument = 'gold' window w as (order by day), "
    "w5 as (order by day rows between 4 preceding and current row)), "
    "f as (select day, max(case when factor = 'oil' then factor_ret end) as oil_ret, "
    "max(case when factor = 'dxy' then factor_ret end) as dxy_ret, "
    "max(case when factor = 'spx' then factor_ret end) as spx_ret from aligned group by day), "
    "p as (select g.*, f.oil_ret, f.dxy_ret, f.spx_ret, "
    "case when g.close <> 0 then cast(g.label_close - g.close as double) / abs(cast(g.close as double)) end "
    "as label, case when g.day < date '2023-01-01' then 'train' when g.day < date '2023-07-01' then 'valid' "
    "else 'test' end as split, case when g.label_day < date '2023-01-01' then 0 "
    "when g.label_day < date '2023-07-01' then 1 else 2 end as label_rank from g left join f on g.day = f.day) "
    "select day, close, label, label_close, label_day, split from p where label is not null and close <> 0 "
    "and label_rank <= case split when 'train' then 0 when 'valid' then 1 else 2 end "
    "and ret is not null and ret_lag_1 is not null and vol_5 is not null and oil_ret is not null "
    "and dxy_ret is not null and spx_ret is not null")

BY_QUERY["training_set"] = TRAINING_SET_SQL


UPSERT_BAR_DOCUMENTS_SQL = _typed(
    "select instrument || '|' || strftime(day, '%Y-%m-%d') as _id, instrument, day, "
    "struct_pack(open := open, high := high, low := low, close := close) as price, volume, pct "
    "from latest_bar_per_day")

QUOTE_PAIR_JOIN_SQL = _typed(
    _DEDUP + ", kept as (select instrument, ts, price from judged where kept) "
    "select g.ts as gold_ts, d.ts as dxy_ts, g.price as gold_price, d.price as dxy_price "
    "from kept g join kept d on g.instrument = 'gold' and d.instrument = 'dxy' "
    "and abs(epoch_us(g.ts) - epoch_us(d.ts)) <= 60000000")

SLIDING_QUOTE_VOLATILITY_SQL = _typed(
    _DEDUP + ", kept as (select instrument, ts, price from judged where kept), "
    "windows as (select instrument, price, to_timestamp((floor(epoch_us(ts) / 900000000) - k) * 900) "
    "as window_start from kept, (select unnest(range(4)) as k)) "
    "select instrument, window_start, count(*) as quotes, avg(cast(price as double)) as mean_price, "
    "stddev_samp(cast(price as double)) as sd_price, cast(max(price) - min(price) as decimal(18,4)) as spread "
    "from windows group by 1, 2")

BY_QUERY.update({
    "upsert_bar_documents": UPSERT_BAR_DOCUMENTS_SQL,
    "quote_pair_join": QUOTE_PAIR_JOIN_SQL,
    "sliding_quote_volatility": SLIDING_QUOTE_VOLATILITY_SQL,
})

GOLD_PRICE_BY_CURRENCY_SQL = _typed_with_crawls(
    ", gold as (select i.instrument, i.currency, b.day, b.close from merge_history_and_live_bars b, instruments i "
    "where b.instrument = 'gold' and i.unit = 'units per USD'), "
    "rated as (select g.instrument, g.currency, g.day, g.close as gold_close, r.close as rate_close, "
    "cast(g.close as double) * cast(r.close as double) as price from gold g "
    "asof join merge_history_and_live_bars r on r.instrument = g.instrument and g.day >= r.day "
    "where g.day - r.day <= 5) "
    "select instrument, currency, day, gold_close, rate_close, price, price / nullif(lag(price) over w, 0) - 1 as ret, "
    "cast(gold_close as double) / nullif(lag(cast(gold_close as double)) over w, 0) - 1 as gold_ret, "
    "cast(rate_close as double) / nullif(lag(cast(rate_close as double)) over w, 0) - 1 as fx_ret "
    "from rated window w as (partition by instrument order by day)")

BY_QUERY["gold_price_by_currency"] = GOLD_PRICE_BY_CURRENCY_SQL
