"""Keywords, stores and CSS selectors for the matching rules. Functions take them as default arguments."""

from dataclasses import dataclass

UNKNOWN_STORE = "Desconhecido"
UNKNOWN_BRAND = "Desconhecida"

# Brands in order of precedence: if a title matches several, the first one listed is used.
BRANDS = tuple(
    "Apple Samsung Motorola Xiaomi Nokia Asus Google Sony LG Realme OnePlus Huawei Infinix OPPO Vivo "
    "Lenovo".split()
)

# Under this collation, 'Loja São João' and 'LOJA SAO JOAO' compare equal.
CASE_ACCENT_INSENSITIVE_COLLATION = "UNICODE_CI_AI"

# Colour keywords that identify a product variant.
COLOURS = tuple(
    "preto black azul blue verde green branco white cinza gray graphite violet violeta pink rosa".split()
)

# Watchlist headers for the product name column, and header substrings that identify a link column.
NAME_HEADERS = ("nome", "produto", "product", "item", "descricao", "descrição")
LINK_HEADER_PARTS = ("link", "url")

# Snapshot file name patterns, and the cell values treated as null in those files.
SNAPSHOT_PREFIX = "produtos_scrape_"
CSV_SNAPSHOTS = f"{SNAPSHOT_PREFIX}*.csv"
WORKBOOK_SNAPSHOTS = f"{SNAPSHOT_PREFIX}*.xlsx"
SNAPSHOT_PATTERNS = (CSV_SNAPSHOTS, WORKBOOK_SNAPSHOTS)
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")

# Common formats for collection timestamps entered manually or exported from spreadsheets.
TIME_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd",
    "dd/MM/yyyy HH:mm",
)


@dataclass(frozen=True)
class Store:
    """A store tracked in the reports."""

    name: str
    """Display name used in reports."""
    site: str
    """Short site label. Pages whose hostname contains it are assumed to have this store as the seller."""
    aliases: tuple[str, ...]
    """Case-insensitive substrings that identify the store in raw store names and hostnames."""
    selectors: tuple[str, ...] = ()
    """CSS selectors for the price elements on the store's pages."""


# Tracked stores in order of precedence: text that matches both resolves to the first.
MAGALU = Store(
    name="Magalu",
    site="magalu",
    aliases=("magalu", "magazineluiza"),
    selectors=(
        '[data-testid="price-value"]',
        '[data-testid="price-big"]',
        '[data-testid="price-amount"]',
        '[class*="Price"]',
        '[itemprop="price"]',
    ),
)
KABUM = Store(
    name="KaBuM!",
    site="kabum",
    aliases=("kabum",),
    selectors=(
        '[data-testid="product-price"]',
        "span.finalPrice",
        "h4.finalPrice",
        ".priceCard strong",
        '[itemprop="price"]',
    ),
)
TRACKED_STORES = (MAGALU, KABUM)

# Fallback price selectors, tried on every page after the store-specific ones.
COMMON_SELECTORS = ('[itemprop="price"]', '[data-testid*="price"]', '[class*="price"]')
