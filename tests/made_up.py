"""Synthetic test wikis with deliberate edge cases, data skew and malformed rows."""

import gzip
import random
from datetime import datetime, timedelta, timezone
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linkloom.sources.tables import DUMP_SCHEMAS, TABLE_SCHEMAS

DATE = "20190301"
FEBRUARY = datetime(2019, 2, 1, tzinfo=timezone.utc)

EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        " padded ",
        "NULL",
        "null",
        "NaN",
        "\\N",
        "0",
        "#hash",
        "a,b",
        "F_(a),(b)",
        "x');",
        " VALUES ",
    ],
    *[
        "O'Brien",
        '"',
        '""',
        '"quoted"',
        "\\",
        "\\\\",
        "back\\n",
        "end\\",
        "\\|",
        "$1",
        "1:2",
        "%",
        "_",
    ],
    *[
        "Café",
        "Cafe\u0301",
        "CAFÉ",
        "ｶ",
        "\U00020000",
        "\U00020000\U00020001",
        "line\u2028break",
        "next\x85line",
    ],
]
CONTROL_TEXTS = [
    "tab\there",
    "two\nlines",
    "dos\r\nlines",
    "\r",
    "\n",
    "nul\x00",
    "\x00",
    "\b\x1a",
]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_ESCAPES = {
    "\\": "\\\\",
    "'": "\\'",
    '"': '\\"',
    "\0": "\\0",
    "\b": "\\b",
    "\n": "\\n",
    "\r": "\\r",
    "\x1a": "\\Z",
}


def sql_value(value):
    if isinstance(value, str):
        return (
            "'"
            + "".join(_ESCAPES.get(character, character) for character in value)
            + "'"
        )
    return "NULL" if value is None else str(value)


def build_insert_statement(table, rows):
    tuples = ",".join("(" + ",".join(map(sql_value, row)) + ")" for row in rows)
    return f"INSERT INTO `{table}` VALUES {tuples};"


def page_row(page_id, title, flag=0, namespace=0):
    return (
        page_id,
        namespace,
        title,
        "",
        flag,
        "0",
        "0.50",
        "20190301000000",
        None,
        "1",
        "9",
        "wikitext",
        None,
    )


def write_dump(root, table, lines, date=DATE, zipped=True):
    path = Path(root, table, f"testwiki-{date}-{table}.sql{'.gz' if zipped else ''}")
    path.parent.mkdir(parents=True, exist_ok=True)
    content = lines if isinstance(lines, bytes) else "\n".join(lines).encode()
    path.write_bytes(gzip.compress(content) if zipped else content)


def write_rows(path, table, rows):
    schema = TABLE_SCHEMAS[table]
    if isinstance(schema, str):
        columns = [column.split() for column in schema.split(",")]
    else:
        columns = [
            (field.name, field.dataType.simpleString().upper()) for field in schema
        ]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_tables(tables_dir, rows_by_table):
    """Write all input tables as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(
            Path(tables_dir, f"{table}.parquet"), table, rows_by_table.get(table, [])
        )
    return str(tables_dir)


def build_wiki_from_edges(edges, extra_nodes=()):
    """Build page and pagelinks rows from an edge list, giving article ``n`` the title ``P<n>``."""
    nodes = {node for edge in edges for node in edge} | set(extra_nodes)
    return {
        "wiki_page": [page_row(node, f"P{node}") for node in nodes],
        "wiki_pagelinks": [(source, 0, f"P{target}", 0) for source, target in edges],
    }


def generate_edge_case_wiki(seed=7):
    rng = random.Random(seed)
    pages, redirects, links = _generate_snapshot(rng)
    titles = [page[2] for page in pages] + ["Nowhere", "Soon", "Later"]
    return {
        "wiki_page": pages,
        "wiki_redirect": redirects,
        "wiki_pagelinks": links,
        "dump_lines": _generate_dump_lines(rng, pages, redirects, links),
        "page_changes": _generate_page_changes(rng, pages, titles),
        "link_changes": _generate_link_changes(rng, pages, links, titles),
        "csv_lines": list(enumerate(_generate_csv_lines(rng))),
        "run_lines": _generate_run_lines(rng),
        "title_lookups": _generate_lookups(rng, titles),
        "path_requests": _generate_path_requests(rng, titles),
    }


def _generate_snapshot(rng):
    named_titles = [
        "Front_Portal",
        "Amberlow_Ferry",
        "Zennick_Quarry",
        "Ostrevane",
        "Hub",
        "Index_1",
        "Index_2",
        "Index_3",
    ]
    main_titles = named_titles + EDGE_CASE_TEXTS + [f"Page_{n}" for n in range(30)]
    stub_titles = [f"Stub_{n}" for n in range(7)]
    peripheral_titles = [
        "In_1",
        "In_2",
        "Out_1",
        "Out_2",
        "Out_3",
        "Tube",
        "Tendril",
        "Isle_1",
        "Isle_2",
        "Isle_3",
        "Alone",
    ]
    free_ids = [0, -5, 2**40, 2**63 - 1, *rng.sample(range(1, 900), 160)]
    id_by_title = dict(
        zip(
            rng.sample(main_titles, len(main_titles)) + stub_titles + peripheral_titles,
            free_ids,
            strict=False,
        )
    )
    pages = [
        page_row(page_id, title, rng.choice([0, 0, 0, None, 2]))
        for title, page_id in id_by_title.items()
    ]
    pages += [page_row(free_ids.pop(), title) for title in ("Page_1", "page 1", "Hub")]
    pages += [
        page_row(free_ids.pop(), title, namespace=namespace)
        for title, namespace in (("Hub", 1), ("Talk", 1))
    ]

    redirect_pairs = [
        ("Amberlow", "Amberlow_Ferry"),
        ("Self", "Self"),
        ("Ping", "Pong"),
        ("Pong", "Ping"),
        ("Into_loop", "Ping"),
    ]
    redirect_pairs += [
        ("Gone", "Nowhere"),
        ("To_gone", "Gone"),
        ("Page_2", "Page_3"),
        ("Twice", "Page_4"),
        ("Twice", "Page_4"),
    ]
    redirect_pairs += [(f"Hub_{n}", "Hub") for n in range(9)] + list(
        pairwise([f"Chain_{n}" for n in range(7)] + ["NULL"])
    )
    redirects = [(id_by_title["Page_5"], 0, "Hub", None, None), (999, 0, "Hub", "", "")]
    for title, namespace, target in [
        (title, 0, target) for title, target in redirect_pairs
    ] + [("To_talk", 1, "Talk")]:
        pages.append(page_row(free_ids.pop(), title, 1))
        fragment = rng.choice(CONTROL_TEXTS + EDGE_CASE_TEXTS)
        redirects.append(
            (pages[-1][0], namespace, target, rng.choice([None, "", "fr"]), fragment)
        )
    pages.append(page_row(free_ids.pop(), "No_row", 1))

    link_pairs = []
    for position, title in enumerate(main_titles):
        cluster = main_titles[position % 4 :: 4]
        link_pairs += [(title, target) for target in rng.sample(cluster, 3)]
        link_pairs += [
            (title, rng.choice(main_titles + [title for title, _ in redirect_pairs]))
        ] * rng.choice([0, 0, 1, 2])
        link_pairs += [(title, "Hub")] * rng.choice([0, 6])
    link_pairs += [
        (index_title, target)
        for index_title in named_titles[-3:]
        for target in rng.sample(main_titles, 28)
    ]
    link_pairs += [
        (title, target)
        for n, title in enumerate(stub_titles)
        for target in main_titles[-12 + n // 2 :] + ["Hub"] * (n % 2)
    ]
    walks = [
        "In_1 In_2 In_1 Hub Out_1 Out_2 Out_3 Out_2",
        "In_2 Tube Out_3",
        "Tendril Out_1",
    ]
    walks += ["Isle_1 Isle_2 Isle_3 Isle_1"]
    link_pairs += [pair for walk in walks for pair in pairwise(walk.split())]
    links = [(id_by_title[source], 0, target, 0) for source, target in link_pairs]
    links += [
        (
            rng.choice([998, *(page[0] for page in pages[-30:])]),
            rng.choice([0, 1]),
            title,
            rng.choice([0, 0, 1]),
        )
        for title in [
            "Hub",
            "Talk",
            "To_talk",
            "Nowhere",
            "hub",
            "Pag_7",
            "Gone",
            "Chain_2",
        ]
        * 6
    ]
    return pages, redirects, links


def _generate_dump_lines(rng, pages, redirects, links):
    updated_pages = [
        page_row(page[0], rng.choice([page[2], "Moved"]), rng.choice([0, 1, None]))
        for page in pages[::9]
    ]
    rows_by_table = {
        "page": pages[3:] + updated_pages + [page_row(950, "Soon")],
        "redirect": redirects,
        "pagelinks": links[20:],
    }
    rows_by_table["pagelinks"] += [(950, 0, "Hub", 0), (0, 0, "Soon", 0)]
    lines = []
    for date in (DATE, "20190320"):
        for table, rows in rows_by_table.items():
            columns = (
                DUMP_SCHEMAS[table].names
                if date == DATE
                else DUMP_SCHEMAS[table].names[1:] + ["surplus"]
            )
            statements = [
                build_insert_statement(table, rows[start : start + 9])
                for start in range(0, len(rows), 9)
            ]
            malformed = [
                statements[0][:-7],
                build_insert_statement(table, [rows[0], rows[1][:-1]]),
                build_insert_statement(table, [(None, *rows[0][1:])]),
                build_insert_statement(table, [(1, 2**31, *rows[0][2:])]),
                statements[0].lower(),
                "-- " + statements[0],
            ]
            body = statements + statements[:1] + malformed
            texts = [f"  `{name}` int," for name in columns * 2] + rng.sample(
                body, len(body)
            )
            lines += [
                (date, table, text)
                for text in texts + (["-- Dump completed", ""] if date == DATE else [])
            ]
    return [(3 * n, *line) for n, line in enumerate(lines)]


def _generate_change_feed(rng, payloads):
    """Generate shuffled change events around the end of February, with timestamp ties, late arrivals and duplicates."""
    changes = []
    for change_id, payload in enumerate(payloads):
        changed_at = FEBRUARY + timedelta(
            days=22, hours=rng.choice([3, 27, rng.randrange(160)])
        )
        delay = timedelta(seconds=rng.choice([0, 5, 3600, 3600.000001, 100_000]))
        changes.append((change_id, changed_at, changed_at + delay, *payload))
    changes += rng.sample(changes, len(changes) // 5)
    return rng.sample(changes, len(changes))


def _generate_page_changes(rng, pages, titles):
    payloads = []
    for _ in range(90):
        page_id = rng.choice(
            [pages[9][0], rng.choice(pages)[0], rng.randrange(950, 960)]
        )
        op = rng.choice(["create", "move", "edit", "edit", "delete", "protect"])
        title = rng.choice(["Soon", "Soon", "Hub", None, rng.choice(titles)])
        target = rng.choice(
            [(None, None), (0, None), (0, "Soon"), (0, rng.choice(titles)), (1, "Hub")]
        )
        payloads.append(
            (
                op,
                page_id,
                rng.choice([0, 0, 0, 0, 1, None]),
                title,
                rng.choice([0, 1, None]),
                *target,
            )
        )
    return _generate_change_feed(rng, payloads)


def _generate_link_changes(rng, pages, links, titles):
    payloads = []
    for _ in range(300):
        random_key = (
            rng.choice(pages)[0],
            rng.choice([0, 0, 0, 1]),
            rng.choice(["Soon", "Hub", rng.choice(titles)]),
        )
        key = rng.choice([random_key, random_key, links[0][:3], rng.choice(links)[:3]])
        op = rng.choice(["add", "add", "add", "remove", "remove", "touch"])
        payloads.append((op, *key, rng.choice([0, 0, 0, 1])))
    return _generate_change_feed(rng, payloads)


def _generate_csv_lines(rng):
    titles = EDGE_CASE_TEXTS + [
        '"' + text.replace('"', '""') + '"' for text in EDGE_CASE_TEXTS
    ]
    numbers = [
        "7",
        "+7",
        "-7",
        "007",
        '"7"',
        "",
        '""',
        " 7",
        "7x",
        "7.0",
        str(2**63),
        "7,8",
    ]
    return (
        [f"{title},{rng.choice(numbers)}" for title in titles * 2]
        + ["same,1"] * 70
        + ["", "", "no comma"]
    )


def _generate_run_lines(rng):
    lines = [
        f"{text},{rng.randrange(3)}" for text in EDGE_CASE_TEXTS * 3
    ] + EDGE_CASE_TEXTS
    runs = {
        1: sorted(lines),
        2: rng.sample(lines, 40),
        2**40: ["only"],
        -3: ["", "", ","],
    }
    run_lines = [(run_id, line) for run_id, run in runs.items() for line in run]
    return [(2 * n, run_id, line) for n, (run_id, line) in enumerate(run_lines)]


def _generate_lookups(rng, titles):
    queries = titles + [
        typo
        for title in titles[::3]
        for typo in (title[:1] + "x" + title[2:], title[:2] + title[3:])
    ]
    queries += [" front portal ", "Hubb", "xHub", "uHb", None, "z" * 3000] + [
        "Hub",
        "Twice",
        "Page_1",
    ] * 40
    bounds = [None, None, None, -4, 10**6, *range(20, 90, 2)]
    return [
        (n, rng.choice([0, n // 4]), title, rng.choice(bounds), rng.choice(bounds))
        for n, title in enumerate(queries)
    ]


def _generate_path_requests(rng, titles):
    endpoints = [
        ("Amberlow", "Amberlow_Ferry"),
        (None, "Hub"),
        ("Hub", "Gone"),
        ("Hub", "Alone"),
        ("In_1", "Out_3"),
    ] * 2
    endpoints += [(rng.choice(titles[:70]), rng.choice(titles[:70])) for _ in range(25)]
    return [
        (n, start, end, rng.choice([None, None, None, -1, 0, 2, 3, 4]))
        for n, (start, end) in enumerate(endpoints)
    ]
