"""Reference page extraction using a DOM tree built with the standard library's HTML parser."""

from functools import cache
from html.parser import HTMLParser

from tests.support.records import read, parse_number


class Node:
    def __init__(self, tag, attributes=()):
        self.tag = tag
        self.attributes = {name: value or "" for name, value in attributes}
        self.children = []

    def own(self, excluded_tag):
        """Yield all descendants, skipping ``excluded_tag`` elements and their subtrees."""
        for child in self.children:
            if isinstance(child, str):
                yield child
            elif child.tag != excluded_tag:
                yield child
                yield from child.own(excluded_tag)

    def texts(self, excluded_tag):
        return [node for node in self.own(excluded_tag) if isinstance(node, str)]

    def cells(self):
        return [node for node in self.own("table") if getattr(node, "tag", "") == "td"]

    def find(self, tag, within=None):
        """Yield descendants with ``tag``, optionally only below nodes that satisfy ``within``."""
        for child in self.children:
            if isinstance(child, Node):
                if child.tag == tag and within is None:
                    yield child
                yield from child.find(
                    tag, None if within is None or within(child) else within
                )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node("")]

    def handle_starttag(self, tag, attrs):
        tags_to_close = {
            "tr": ("tr", "td", "th"),
            "td": ("td", "th"),
            "th": ("td", "th"),
        }.get(tag, ())
        for depth in reversed(range(len(self.path))):
            if self.path[depth].tag == "table":
                break
            if self.path[depth].tag in tags_to_close:
                del self.path[depth:]
        self.path[-1].children.append(node := Node(tag, attrs))
        self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        del self.path[max(depths, default=len(self.path)) :]
        self.handle_comment("")

    def handle_comment(self, data):
        self.path[-1].children.append(Node("break"))

    def handle_data(self, data):
        parent = self.path[-1]
        if parent.tag in ("script", "style"):
            return
        if parent.children and isinstance(parent.children[-1], str):
            data = parent.children.pop() + data
        parent.children.append(data)


def _parse_html(html):
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]


@cache
def table_rows(html, css_class="common-table"):
    def is_history_table(node):
        return (
            node.tag == "table"
            and css_class in node.attributes.get("class", "").split()
        )

    return [
        ["".join(text.strip() for text in cell.texts("table")) for cell in row.cells()]
        for row in _parse_html(html).find("tr", is_history_table)
    ]


def extract_ranking_links(html):
    def is_ranking_table(node):
        return node.tag == "table" and node.attributes.get("id") == "top-games"

    return [
        (link.attributes.get("href", ""), "".join(link.texts("a")).strip())
        for link in _parse_html(html).find("a", is_ranking_table)
    ]


def extract_cell_rows(html):
    return [[cell.replace(",", "") for cell in row] for row in table_rows(html)]


def _parse_count(text, number_type):
    try:
        return parse_number("0" if text in ("", "-") else text, number_type)
    except ValueError:
        return None


def parse_data_rows(html):
    """Return ``(row_pos, cells, avg, peak)`` for each data row, with None for unparseable counts."""
    return [
        (pos, cells, _parse_count(cells[1], float), _parse_count(cells[4], int))
        for pos, cells in enumerate(extract_cell_rows(html))
        if pos and len(cells) >= 5
    ]


def parse_valid_rows(html):
    """Return ``(row_pos, month, avg, peak)`` for each row whose counts parse successfully."""
    rows = parse_data_rows(html)
    return [
        (pos, cells[0] or None, *counts)
        for pos, cells, *counts in rows
        if None not in counts
    ]


def read_successful_fetches(data_dir):
    fetches = read(data_dir, "game_pages")
    return [
        fetch
        for fetch in fetches
        if fetch["status"] == 200 and fetch["html"] is not None
    ]


def fetch_order(fetch):
    return fetch["fetched_at"], fetch["fetch_id"]


def expected_ranking(data_dir):
    """Return ``(rank, listing_id, appid, game_name)`` for each listing."""
    listings = []
    for page in sorted(
        read(data_dir, "ranking_pages"), key=lambda page: page["listing_id"]
    ):
        for href, text in extract_ranking_links(page["html"] or ""):
            last_segment = href.rpartition("/")[2]
            if (
                href.startswith("/app/")
                and last_segment.isdigit()
                and int(last_segment) < 2**63
            ):
                listings.append(
                    (
                        len(listings) + 1,
                        page["listing_id"],
                        int(last_segment),
                        text or None,
                    )
                )
    return listings


def collected(data_dir):
    """Return ``(rank, appid, game_name, month, avg, peak)`` rows in collection order."""
    fetches = sorted(read_successful_fetches(data_dir), key=fetch_order)
    latest_html_by_url = {fetch["url"]: fetch["html"] for fetch in fetches}
    return [
        (rank, appid, name, *row[1:])
        for rank, _, appid, name in expected_ranking(data_dir)
        for row in parse_valid_rows(
            latest_html_by_url.get(f"https://charts.example/app/{appid}", "")
        )
    ]
