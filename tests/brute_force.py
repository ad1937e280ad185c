"""Row-by-row reference implementations of page extraction and file reading, using standard library parsers."""

import csv
import io
import json
import re
import zipfile
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from xml.dom import minidom

from pricewatch import schemas

AMOUNT = re.compile(r"[0-9]{1,3}(?:\.[0-9]{3})*,[0-9]{2}")
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def normalize_whitespace(text: str) -> str:
    return " ".join(text.split())


class Element:
    def __init__(self, tag: str, attributes: list, ancestors: list) -> None:
        self.tag = tag
        self.attributes = dict(attributes)
        self.ancestors = list(ancestors)
        self.pieces = []

    def __getitem__(self, name: str) -> str:
        return self.attributes.get(name) or ""


SELECTORS = {
    '[data-testid="price-value"]': lambda e: e["data-testid"] == "price-value",
    '[data-testid="price-big"]': lambda e: e["data-testid"] == "price-big",
    '[data-testid="price-amount"]': lambda e: e["data-testid"] == "price-amount",
    '[class*="Price"]': lambda e: "Price" in e["class"],
    '[data-testid="product-price"]': lambda e: e["data-testid"] == "product-price",
    "span.finalPrice": lambda e: e.tag == "span" and "finalPrice" in e["class"].split(),
    "h4.finalPrice": lambda e: e.tag == "h4" and "finalPrice" in e["class"].split(),
    ".priceCard strong": lambda e: e.tag == "strong"
    and any("priceCard" in a["class"].split() for a in e.ancestors),
    '[itemprop="price"]': lambda e: e["itemprop"] == "price",
    '[data-testid*="price"]': lambda e: "price" in e["data-testid"],
    '[class*="price"]': lambda e: "price" in e["class"],
}
SITE_SELECTORS = {
    "magalu": [0, 1, 2, 3, 8, 8, 9, 10],
    "kabum": [4, 5, 6, 7, 8, 8, 9, 10],
    "": [8, 9, 10],
}


class Page(HTMLParser):
    """Parse the HTML of a fetch record and extract its prices, seller and rating."""

    def __init__(self, fetch: dict) -> None:
        super().__init__()
        self.fetch = fetch
        self.id = fetch["fetch_id"]
        self.elements = []
        self.open = []
        self.feed(fetch["html"])
        self.close()
        self.host = re.split("[/?#]", fetch["url"].partition("://")[2])[0].lower()
        self.site = (
            "magalu"
            if re.search("magalu|magazineluiza", self.host)
            else "kabum" * ("kabum" in self.host)
        )

    def handle_starttag(self, tag, attrs):
        self.elements.append(Element(tag, attrs, self.open))
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open.append(self.elements[-1])

    def handle_endtag(self, tag):
        indices = [
            index for index, element in enumerate(self.open) if element.tag == tag
        ]
        self.open = self.open[: indices[-1]] if indices else self.open

    def handle_data(self, data):
        is_raw = self.open and self.open[-1].tag in ("script", "style")
        for element in self.open[-1:] if is_raw else self.open:
            element.pieces.append(data)

    def values(self) -> list:
        json_ld_values = []
        for element in self.elements:
            if element.tag == "script" and element["type"] == "application/ld+json":
                try:
                    value = json.loads("".join(element.pieces))
                except ValueError:
                    continue
                json_ld_values += value if isinstance(value, list) else [value]
        return json_ld_values

    def members(self, name: str) -> list:
        return [
            value[name]
            for value in self.values()
            if isinstance(value, dict) and name in value
        ]

    def structured_prices(self) -> list[str]:
        offers = [
            o
            for member in self.members("offers")
            for o in (member if isinstance(member, list) else [member])
        ]
        prices = [
            o.get(key)
            for o in offers
            if isinstance(o, dict)
            for key in ("price", "lowPrice", "highPrice")
        ]
        return [label for label in map(structured_label, prices) if label]

    def shown_prices(self) -> list[tuple[str, str]]:
        selectors = [
            list(SELECTORS.items())[index] for index in SITE_SELECTORS[self.site]
        ]
        texts = [
            (f"sel:{css}", normalize_whitespace(" ".join(e.pieces)))
            for css, matches in selectors
            for e in self.elements
            if matches(e)
        ]
        return [(reason, text) for reason, text in texts if AMOUNT.search(text)]

    def ranked(self) -> list[tuple[Decimal, str, str]]:
        price_texts = [
            ("jsonld", label) for label in self.structured_prices()
        ] + self.shown_prices()
        candidates = [
            (parse_amount(text), reason, f"R$ {AMOUNT.search(text)[0]}")
            for reason, text in price_texts
        ]
        return sorted(candidates, key=lambda candidate: candidate[:2])

    def best(self) -> tuple:
        ranked = self.ranked()
        audit_trail = "; ".join(
            f"{label} | {float(value)} | {reason}"
            for value, reason, label in ranked[:5]
        )
        return (
            (ranked[0][2], ranked[0][0], audit_trail, len(ranked))
            if ranked
            else ("", None, "", 0)
        )

    def seller(self) -> tuple[str, str]:
        sellers = [
            offer.get("seller")
            for offer in self.members("offers")
            if isinstance(offer, dict)
        ]
        names = [seller.get("name") for seller in sellers if isinstance(seller, dict)]
        seller_match = re.search(
            r"(?i)Vendido(?: e entregue)? por[: ]+([A-Za-z0-9\-._\s]+)",
            self.fetch["html"],
        )
        candidates = [
            (name, "jsonld") for name in reversed(names) if isinstance(name, str)
        ]
        candidates += [
            (normalize_whitespace(seller_match[1]) if seller_match else "", "text")
        ]
        candidates += [
            (name, "host")
            for part, name in (("magalu", "Magalu"), ("kabum", "KaBuM!"))
            if part in self.host
        ]
        return next(
            (candidate for candidate in candidates if candidate[0]), ("", "none")
        )

    def rating(self) -> tuple[str, int | None]:
        ratings = [
            member
            for member in self.members("aggregateRating")
            if isinstance(member, dict)
        ]
        value = next(
            (
                rating["ratingValue"]
                for rating in ratings
                if is_set(rating.get("ratingValue"))
            ),
            "",
        )
        text = (
            normalize_whitespace(value)
            if isinstance(value, str)
            else str(value).removesuffix(".0")
        )
        score = re.fullmatch(r"(\d+[.,]\d+)", text) or re.search(
            r"(\d+[.,]\d+)\s*(?:/|de)?\s*5", text
        )
        count_keys = [
            ("reviewCount" if is_set(rating.get("reviewCount")) else "ratingCount")
            for rating in ratings
        ]
        counts = [
            parse_count(rating.get(key)) for rating, key in zip(ratings, count_keys)
        ]
        label = f"{score[1].replace('.', ',')} de 5" if score else text
        return label, next((count for count in counts if count is not None), None)


def is_set(value) -> bool:
    return value not in (None, False, 0, "")


def parse_amount(text: str) -> Decimal:
    return Decimal(re.sub(r"\D", "", AMOUNT.search(text)[0])) / 100


def structured_label(price) -> str | None:
    if isinstance(price, str) and AMOUNT.search(price):
        return f"R$ {AMOUNT.search(price)[0]}"
    if not NUMBER.fullmatch(str(price).strip()) or abs(float(price)) >= 1e16:
        return None
    value = abs(Decimal(str(price).strip())).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return f"R$ {value:,}".translate(str.maketrans(",.", ".,"))


def parse_count(count) -> int | None:
    if type(count) in (int, float):
        return int(count)
    digits = (
        re.search(r"\d{1,3}(?:\.\d{3})*", count) if isinstance(count, str) else None
    )
    return int(digits[0].replace(".", "")) if digits else None


def sheet(content: bytes) -> dict[tuple[int, int], str | float] | None:
    """Return the first sheet's non-empty cells that have a header, keyed by (row, column); None if not a workbook."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part: str, tag: str) -> list:
        part = f"xl/{part.removeprefix('/xl/')}"
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            text_node.data
            for child in node.getElementsByTagName(tag)
            for text_node in child.childNodes
        )

    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item, "t") for item in read_elements("sharedStrings.xml", "si")
    ]
    readers = {
        "s": lambda cell: shared_strings[int(get_text(cell, "v"))],
        "inlineStr": lambda cell: get_text(cell, "t"),
        "": lambda cell: float(get_text(cell, "v")),
    }
    cells = {
        (int(cell.getAttribute("r")[1:]), ord(cell.getAttribute("r")[0]) - 64): readers[
            cell.getAttribute("t")
        ](cell)
        for cell in read_elements(
            targets[read_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "c"
        )
    }
    return {
        coords: value
        for coords, value in cells.items()
        if value != "" and cells.get((1, coords[1]), "") != ""
    }


def cell_text(value: str | float) -> str:
    return value if isinstance(value, str) else f"{Decimal(repr(value)).normalize():f}"


def parse_snapshot_file(
    name: str, content: bytes
) -> tuple[list[str], list[dict], int] | None:
    """Return a snapshot file's header, typed records and skipped record count, or None if it is unreadable."""
    if name.endswith(".xlsx"):
        if (cells := sheet(content)) is None:
            return None
        columns = sorted(column for row, column in cells if row == 1)
        rows = sorted({1} | {row for row, _ in cells})
        header, *lines = [
            [cell_text(cells.get((row, column), "")) for column in columns]
            for row in rows
        ]
    else:
        try:
            header, *lines = [
                line
                for line in csv.reader(
                    io.StringIO(content.decode("utf-8-sig"), newline="")
                )
                if line
            ]
        except ValueError:
            return None

    def cast_value(field, text: str):
        if field.dataType == schemas.NUMBER:
            return float(text) if NUMBER.fullmatch(text) else None
        return (
            None
            if text in ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")
            else text
        )

    valid_rows = [dict(zip(header, line)) for line in lines if len(line) <= len(header)]
    records = [
        {
            f.name: cast_value(f, row.get(f.name, ""))
            for f in schemas.SNAPSHOT_FILE_COLUMNS
        }
        for row in valid_rows
    ]
    return header, records, len(lines) - len(valid_rows)
