"""SQL fragments shared by the DuckDB reference queries.

The fragments implement each rule as directly as possible, without optimizing for scale, to give
an independent check of the Spark plans. Each one is a parenthesized relation or an expression.
"""

# Events with a valid timestamp, also exposed as epoch microseconds (us) and milliseconds (ms).
TIMED_EVENTS = """(
    SELECT *, epoch_us(event_time) AS us, us // 1000 AS ms FROM log_events WHERE us >= 0
)"""
URL_EVENTS = f"(FROM {TIMED_EVENTS} WHERE url IS NOT NULL)"
CLIENT_EVENTS = f"(FROM {URL_EVENTS} WHERE ip IS NOT NULL)"

SERIALIZABLE_EVENTS = rf"""(
    SELECT *, coalesce(ip, '-') || ' ' || ms || ' ' || url AS line
    FROM {URL_EVENTS}
    WHERE ms <= 253402300799999 AND url != '' AND NOT regexp_matches(concat(ip, url), '[ \r\n]')
)"""

# Deduplicated requests, with the client's next URL if it was requested within 30 minutes.
REQUESTS = f"""(
    SELECT *, if(lead(us) OVER client - us <= 1800000000, lead(url) OVER client, NULL) AS next_url
    FROM (SELECT DISTINCT ip, event_time, us, url FROM {CLIENT_EVENTS})
    WINDOW client AS (PARTITION BY ip ORDER BY us, url)
)"""

PARTIALS = """(
    SELECT DISTINCT partial_id, window_end, url, hits
    FROM partial_counts
    WHERE url IS NOT NULL AND window_end IS NOT NULL AND hits >= 1
)"""

IS_ERROR = "coalesce(regexp_full_match(http_status, '5[0-9][0-9]'), false)"
HOUR_END = "(ms // 3600000 + 1) * 3600000"

# log_lines split on embedded line breaks, to match the behavior of a text file reader.
FILE_LINES = r"""(
    SELECT unnest(regexp_split_to_array(line || chr(10), '\r\n|\r|\n')[:-2]) AS line FROM log_lines
)"""

# Match one hex-encoded UTF-8 sequence, complete or truncated, falling back to any single byte.
_UTF8_CONTINUATION = "(?:[89AB].)"
_UTF8_SEQUENCE = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION}|(?:E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION}|ED[89].){_UTF8_CONTINUATION}?"
    f"|(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION}|F48.){_UTF8_CONTINUATION}?{_UTF8_CONTINUATION}?|.."
)
TOPIC_LINES = f"""(
    SELECT *, coalesce(try(decode(msg_value)), array_to_string(list_transform(
        regexp_extract_all(hex(msg_value), '{_UTF8_SEQUENCE}'),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))
    ), '')) AS line
    FROM topic_messages
    WHERE topic = 'test-top10'
)"""

COMMITTED_OFFSETS = """(
    SELECT DISTINCT ON (group_name, topic, partition_id) *
    FROM offset_commits
    ORDER BY committed_at DESC, next_offset DESC
)"""


def ceil_to(value: str, step: int) -> str:
    """Round ``value`` up to the nearest multiple of ``step``."""
    return f"({value} + ({step} - {value} % {step}) % {step})"


def utc_date(timestamp: str) -> str:
    """Extract the UTC date of a timestamp, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def short_lines(lines: str) -> str:
    """Parse three-field ``lines``, adding ``pieces`` and ``ms`` (null for malformed lines)."""
    return f"""(
        SELECT *, if(len(pieces) >= 3 AND regexp_full_match(pieces[2], '[+-]?[0-9]+')
                     AND number BETWEEN 0 AND 253402300799999, number, NULL) AS ms
        FROM (
            SELECT *, string_split(rtrim(line, ' '), ' ') AS pieces,
                   try_cast(pieces[2] AS BIGINT) AS number
            FROM {lines}
        )
    )"""


def short_events(lines: str) -> str:
    """Select valid three-field ``lines``, adding ``ip``, ``ms``, ``event_time`` and ``url``."""
    return f"""(
        SELECT *, pieces[1] AS ip, make_timestamptz(ms * 1000) AS event_time, pieces[3] AS url
        FROM {short_lines(lines)}
        WHERE ms IS NOT NULL
    )"""


def extended_lines(lines: str) -> str:
    """Parse six-field ``lines``, adding ``fields`` and ``extended_ms`` (null if malformed)."""
    return rf"""(
        SELECT * EXCLUDE (clock, shift, moment),
               if(abs(shift) <= 1080 AND moment BETWEEN 0 AND 253402300799999, moment, NULL)
                   AS extended_ms
        FROM (
            SELECT *,
                regexp_extract(line,
                    '(?s)^ *([^ ]+) +([^ ]+) +([^ ]+) +([^ ]+) +([^ ]+) +"(.*)" *$',
                    ['ip', 'time', 'url', 'host', 'http_status', 'user_agent']) AS fields,
                regexp_extract(fields['time'],
                    '^(\d\d\d\d-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)'
                    || '(?:Z|([+-])(\d\d):([0-5]\d))$', ['local', 'sign', 'h', 'm']) AS clock,
                coalesce(try_cast(clock['h'] AS BIGINT) * 60 + try_cast(clock['m'] AS BIGINT), 0)
                    * if(clock['sign'] = '-', -1, 1) AS shift,
                epoch_ms(try_cast(clock['local'] AS TIMESTAMP)) - shift * 60000 AS moment
            FROM {lines}
        )
    )"""


def hourly_counts(events: str) -> str:
    """Aggregate events into ``(window_end, url, hits)`` per one-hour tumbling window."""
    return f"(SELECT {HOUR_END} AS window_end, url, count(*) AS hits FROM {events} GROUP BY ALL)"


def explode_sliding_hours(events: str) -> str:
    """Explode each row into its twelve one-hour sliding windows, adding ``window_end``."""
    return f"(SELECT *, (ms // 300000 + unnest(range(1, 13))) * 300000 AS window_end FROM {events})"


def sliding_counts(events: str, predicate: str = "true") -> str:
    """Aggregate matching events into ``(window_end, url, hits)`` per one-hour sliding window."""
    return f"""(
        SELECT window_end, url, count(*) AS hits
        FROM {explode_sliding_hours(events)}
        WHERE {predicate}
        GROUP BY ALL
    )"""


def merged_partials(window_ms: int, partial_counts: str = PARTIALS) -> str:
    """Sum partial counts into ``(window_end, url, hits)`` per tumbling window of ``window_ms``."""
    return f"""(
        SELECT {ceil_to("window_end", window_ms)} AS window_end, url, sum(hits)::BIGINT AS hits
        FROM {partial_counts}
        GROUP BY 1, 2
    )"""


def ranked(
    counts: str, partition_by: str = "window_end", order: str = "hits DESC, url DESC"
) -> str:
    """Rank ``counts`` within each partition, placing ``rank`` after the partition columns."""
    return f"""(
        SELECT {partition_by}, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order}) AS rank,
               * EXCLUDE ({partition_by})
        FROM {counts}
    )"""


def top(
    n: int,
    counts: str,
    partition_by: str = "window_end",
    order: str = "hits DESC, url DESC",
) -> str:
    """Select the top ``n`` ranked rows in each partition."""
    return f"(FROM {ranked(counts, partition_by, order)} WHERE rank <= {n})"


def is_closed(events: str) -> str:
    """Check whether ``window_end`` is at or before the watermark (max event time - 5 seconds)."""
    return f"window_end <= (SELECT max(ms) - 5000 FROM {events})"


def format_header_time(epoch_ms: str, time_zone: str = "UTC") -> str:
    """Format epoch milliseconds as a report header timestamp with whole-second precision."""
    local_time = f"timezone('{time_zone}', make_timestamptz({epoch_ms} * 1000))"
    return f"strftime({local_time}, '%Y-%m-%d %H:%M:%S.0')"


def reports(ranking: str, time_zone: str = "UTC") -> str:
    """Render a ranking as one ``(window_end, report)`` row per window."""
    return f"""(
        SELECT window_end, '时间：' || {format_header_time("window_end", time_zone)} || chr(10) || string_agg(
            'NO' || rank || ': URL=' || url || ' 访问量=' || hits || chr(10), '' ORDER BY rank
        ) AS report
        FROM {ranking}
        GROUP BY window_end
    )"""
