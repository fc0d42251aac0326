"""Column expressions that convert between game ids and history page URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substr, substring_index, when

DEFAULT_SITE = "https://charts.example"
GAME_PATH = "/app/"


def _parse_id(text: Column) -> Column:
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def id_from_href(href: Column) -> Column:
    """Extract the trailing id from a site-relative game link; null for any other link."""
    return when(href.startswith(GAME_PATH), _parse_id(substring_index(href, "/", -1)))


def build_page_url(appid: Column, site: str = DEFAULT_SITE) -> Column:
    """Build the URL of a game's history page."""
    return concat(lit(site + GAME_PATH), appid.cast("string"))


def parse_id_from_url(url: Column, site: str = DEFAULT_SITE) -> Column:
    """Extract the game id from a history page URL; null if anything follows the id."""
    prefix = site + GAME_PATH
    return when(url.startswith(prefix), _parse_id(substr(url, lit(len(prefix) + 1))))
