"""Small edge-case tables for tests. All names, pages and malformed lines are synthetic."""

import datetime
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from playtide.schemas import TABLE_SCHEMAS
from tests.support.records import parse_period_lenient, parse_date_strict

BASE_URL = "https://charts.example/app/"
FETCHED_AT = datetime.datetime(2025, 8, 1, 12)
HEADER_ROW = "<tr><th>Month</th><th>Avg</th><th>Gain</th><th>%</th><th>Peak</th></tr>"
EDGE_CASE_MONTH_LABELS = [
    "Last 30 Days",
    "Last 30 Days*",
    "last 30 days",
    "july 2020",
    "JULY 2020",
    "Jul 2020",
    "July 20",
    " July 2020",
    "July 2020",
    "July  2020",
    "July 2020\n",
    "July 2020 (est.)",
    "July 0000",
    "July -5",
    "July 20.5",
    "July2020",
    "2020-07",
    "July",
    "",
    None,
]


def write_parquet_file(path, table, rows):
    schema = to_arrow_schema(TABLE_SCHEMAS[table])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(output_dir, rows_by_table):
    for table in TABLE_SCHEMAS:
        write_parquet_file(
            output_dir / f"{table}.parquet", table, rows_by_table.get(table, [])
        )
    return str(output_dir)


def label(month_offset, first_year=2012):
    """Return the month label ``month_offset`` months after January of ``first_year``."""
    return f"{datetime.date(first_year + month_offset // 12, month_offset % 12 + 1, 1):%B %Y}"


def render_history_row(*cells):
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"


def render_history_page(readings):
    rows = (
        render_history_row(month, f"{avg:,}", "+1", "+1%", f"{peak:,}")
        for month, avg, peak in readings
    )
    return f'<table class="wide common-table">{HEADER_ROW}{"".join(rows)}</table>'


def render_ranking_page(*games):
    links = "".join(
        f'<tr><td><a href="/app/{appid}">{name}</a></td></tr>' for appid, name in games
    )
    return f'<table id="top-games">{links}</table>'


def _random_walk(rng, length, level):
    values = []
    for month in range(length):
        level *= math.exp(rng.gauss(0, 0.15))
        values.append(round(level * (1 + 0.2 * math.sin(month / 2)), 2))
    return values


def _make_readings(values, first_year=2012, step=1):
    return [
        (
            label(n * step, first_year),
            value,
            None if value is None else int(value * 1.7) + n,
        )
        for n, value in enumerate(values)
    ]


def _make_games():
    """Return an ``(appid, names, readings)`` tuple for each game."""
    rng = random.Random(7)
    values_with_nulls = _random_walk(rng, 60, 900)
    values_with_nulls[9] = values_with_nulls[30] = values_with_nulls[31] = None
    values_with_outliers = _random_walk(rng, 39, 300)
    values_with_outliers[6] = values_with_outliers[20] = 90_000.0
    null_peak_readings = [
        (month, avg, None if 8 < index < 24 else peak)
        for index, (month, avg, peak) in enumerate(
            _make_readings(_random_walk(rng, 36, 700))
        )
    ]
    edge_case_readings = [
        (text, 400.0 + 20 * index, index)
        for index, text in enumerate(EDGE_CASE_MONTH_LABELS)
    ]
    hot_key_readings = _make_readings(
        [3.0, 600.0, 20.0, *_random_walk(rng, 50, 1_200_000)]
    )
    return [
        (
            1,
            ["Hot"],
            hot_key_readings * 3
            + [hot_key_readings[20]] * 120
            + [("Last 30 Days", 1234.5, 2000)],
        ),
        (2, ["Holes"], _make_readings(values_with_nulls)),
        (3, ["Constant"], _make_readings([1_000_000.07] * 45, 2013)),
        (4, ["Dying"], _make_readings(_random_walk(rng, 15, 800) + [0.0] * 30)),
        (
            5,
            ["Straight"],
            _make_readings([round(1000 + 100 * n / 3, 2) for n in range(38)], 2015),
        ),
        (6, ["Twice a year"], _make_readings(_random_walk(rng, 190, 600), 2005)[5::6]),
        (
            7,
            ["Spiky", 'Spiky, "Reborn" \\'],
            _make_readings(values_with_outliers, 2014),
        ),
        (8, ["No peaks"], null_peak_readings),
        (
            9,
            ["Odd labels", None],
            _make_readings(_random_walk(rng, 20, 450), 2019) + edge_case_readings,
        ),
        (10, [None], _make_readings(_random_walk(rng, 12, 5000))),
        (11, ["hot", "Hot "], _make_readings([900.0])),
        (12, [""], _make_readings(_random_walk(rng, 11, 50))),
        (13, ["NA"], _make_readings(_random_walk(rng, 12, 50), 2020, step=2)),
        (14, ["～ wide"], _make_readings(_random_walk(rng, 14, 70))),
        (15, ["Undated"], [("Last 30 Days", None, None)] * 2),
        (2**40, ["\U0001f3b2 dice"], _make_readings(_random_walk(rng, 5, 700), 2024)),
        *(
            (20 + n, ["Placeholder"], _make_readings(_random_walk(rng, 9, 480), 2016))
            for n in range(8)
        ),
        *(
            (40 + n, [f"Chain {n}", f"Chain {n + 1}"], _make_readings([1.0, None]))
            for n in range(6)
        ),
    ]


def _make_raw_history(games):
    rng, rows = random.Random(11), []
    for appid, names, readings in games:
        for scrape_index, name in enumerate([*names, names[0]]):
            scraped_at = FETCHED_AT + datetime.timedelta(
                hours=7 * scrape_index * (appid % 4)
            )
            extra_readings = [
                (label(month), 640.0 + scrape_index, 7) for month in (45, 53, 60)
            ]
            for month, avg, peak in readings + extra_readings * (appid < 5):
                revised_avg = (
                    rng.choice([avg] * 12 + [None, math.nan, 499.99, 500.0])
                    if scrape_index
                    else avg
                )
                rows.append((appid, name, month, revised_avg, peak, scraped_at))
    rows.append((99, "Newcomer", "May 2025", 1.0, 1, FETCHED_AT))
    rng.shuffle(rows)
    return rows


def _make_player_history(games):
    unlisted_games = [(77, [], _make_readings([5.0, 6.0]))]
    return [
        (appid, month, avg, peak, *period, parse_date_strict(month))
        for appid, _, readings in games + unlisted_games
        for month, avg, peak in readings
        if (period := parse_period_lenient(month, datetime.date(2025, 5, 20)))
    ]


def _make_ranking_pages():
    edge_case_html = """
        <a href="/app/98">Outside</a><table id="Top-Games"><a href="/app/97">Case</a></table>
        <TABLE ID=top-games><!-- <a href="/app/96">Comment</a> -->
        <script>"<a href='/app/95'>Script</a>"</script>
        <A HREF='/app/bundle/003'>&nbsp;Beta, &amp; <b>"Co"</b> \\ </A>
        <a href="/app/4"><img src="x.png"></a> <a href="/app/5/">Slash</a> <a>None</a>
        <a href="/app/99999999999999999999">Huge</a> <a data-href="/app/6">Data</a>
        <a href="https://charts.example/app/6">Absolute</a> <a href="/app/2">Two\nlines</a>
        <a href="/app/1">Hot</a> <a href="/app/8">Cut"""
    failed_games_html = render_ranking_page(
        *((appid, f"Failed {appid}") for appid in (50, 51, 52, 53, 51))
    )
    pages = [
        (20, 500, edge_case_html),
        (3, 200, render_ranking_page((1, "Hot"), (53, "Lost"), (7, "霧灯"))),
    ]
    pages += [
        (5, None, None),
        (2**35, 200, failed_games_html + render_ranking_page((54, "No table"))),
    ]
    return [
        (listing_id, "top", status, html, FETCHED_AT)
        for listing_id, status, html in pages
    ]


def _make_game_pages(games):
    html_by_appid = {
        appid: render_history_page(
            reading for reading in readings[:70] if None not in reading
        )
        for appid, _, readings in games
    }
    edge_case_html = "".join(
        [
            "<table class=frame><tr><td><TABLE class='common-table'>",
            render_history_row("May 2020", 1, 2, 3, 4),
            render_history_row(
                "<b>June</b> 2020",
                "<b>1,2</b> <i>.5</i>",
                "",
                "",
                '<a title="a > b">7</a>',
            ),
            render_history_row("", "-", "x", "x", "", "extra"),
            render_history_row(
                "July\n2020", "&nbsp;8.5 ", "", "", "1&#44;0<!-- 9 -->00"
            ),
            *(
                render_history_row("May 2021", avg, "", "", 5)
                for avg in ("n/a", "NaN", "1d", "1e999")
            ),
            *(
                render_history_row("May 2022", 5, "", "", peak)
                for peak in ("12.0", "5+", "9" * 20)
            ),
            render_history_row("short", 1),
            f"<!-- {render_history_row(1, 2, 3, 4, 5)} --><script>{render_history_row(1, 2, 3, 4, 5)}</script>",
            f"</TABLE></td></tr></table><table class=Common-Table>{render_history_row(1, 2, 3, 4, 5)}",
            "</table><table class=common-table>",
            "<tr><td>May 2023</td><td>1</td><td/><td></td><td>4,2",
        ]
    )
    fetches = [
        *((f"{BASE_URL}1", 200, html_by_appid[2], hour) for hour in (0, 1, 1, 2)),
        (f"{BASE_URL}1", 200, html_by_appid[1], 2),
        (f"{BASE_URL}1", 200, html_by_appid[4], 1),
        (f"{BASE_URL}1", 503, html_by_appid[5], 30),
        *(
            (f"{BASE_URL}{appid}", 200, html_by_appid[appid], appid)
            for appid in (2, 3, 4, 5, 7)
        ),
        (f"{BASE_URL}8", 200, edge_case_html, 0),
        (f"{BASE_URL}50", None, None, 3),
        (f"{BASE_URL}51", None, None, 1),
        (f"{BASE_URL}51", 200, None, 1),
        (f"{BASE_URL}52", 404, html_by_appid[2], 5),
        (f"{BASE_URL}52", None, None, 4),
        (f"{BASE_URL}53/", 200, html_by_appid[13], 0),
        (f"{BASE_URL}053", 200, html_by_appid[13], 0),
        (f"{BASE_URL}54", 200, "<p>Nothing here</p>", 0),
    ]
    return [
        (3 * index, url, status, html, FETCHED_AT + datetime.timedelta(hours=hour))
        for index, (url, status, html, hour) in enumerate(fetches)
    ]


def _make_export_lines():
    readings = _make_readings([9.0, 600.0, 9.0, 600.0])
    lines = [
        "appid,game_name,month,avg_players,peak_players",
        *(f'1,"A ""B"", C",{month},{avg},{peak}' for month, avg, peak in readings),
        '1,"A ""B"", C",Last 30 Days,7.5E2,9',
        "",
        " ",
        '2,"Open quote,May 2020,1,2',
        '2,Open at the end,May 2020,1,"2',
        '2,"Stray"text,May 2020,1,2',
        "3,NA,May 2020,,",
        "3,null,july 2020,.5,+2,2019-01-31",
        '"4","",Jul 2020,"1.",""',
        "4, padded \\,May 2020,1,2,",
        "5,#hash,July,1,2",
        "5,,,,",
        ",No id,May 2020,1,2",
        "app6,Bad id,May 2020,1,2",
        "99999999999999999999,Huge id,May 2020,1,2",
        *(
            f"6,Bad average,May 2020,{avg},2"
            for avg in ("NaN", "1d", "1e999", "#VALUE!")
        ),
        "6,Bad peak,May 2020,1,12.5",
        *(
            f"6,Bad date,May 2020,1,2,{day}"
            for day in ("2024-13-01", "2023-02-29", "2024-1-1")
        ),
        "6,Too few,May 2020,1",
        "6,Too many,May 2020,1,2,,x",
        "appid,game_name,month,avg_players,peak_players,date",
    ]
    file_names = [
        "players_top_with_names.csv",
        "z PLAYERS, new.csv",
        "players.CSV",
        "unlisted.csv",
    ]
    file_lines = [
        (name, line) for index, name in enumerate(file_names) for line in lines[index:]
    ]
    return [(2 * index, name, line) for index, (name, line) in enumerate(file_lines)]


def tables():
    games = _make_games()
    file_day_offsets = {
        "players_top_with_names.csv": 1,
        "z PLAYERS, new.csv": 1,
        "players_empty.csv": 0,
        "players.CSV": 2,
        "wishlist.csv": 3,
    }
    watchlist_names = [
        "Hot",
        "Hot",
        "HOT",
        "Holes",
        "Placeholder",
        "Odd labels",
        "Undated",
        "",
        " ",
        None,
    ]
    game_rows = [(appid, name) for appid, names, _ in games for name in names]
    return {
        "games": [*game_rows, (78, " Unplayed")],
        "player_history": _make_player_history(games),
        "raw_history": _make_raw_history(games),
        "watchlist": list(enumerate(watchlist_names)),
        "ranking_pages": _make_ranking_pages(),
        "game_pages": _make_game_pages(games),
        "export_files": [
            (name, FETCHED_AT + datetime.timedelta(days))
            for name, days in file_day_offsets.items()
        ],
        "export_lines": _make_export_lines(),
    }
