"""Fuzz the text parsing rules with edge-case fragments and compare them with Python reference implementations."""

import hashlib
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, substring
from pricewatch.functions import money, ratings, stores, titles
from pricewatch.vocabulary import BRANDS, COLOURS
from tests.brute_force import normalize_whitespace
from tests.support import evaluate, frame

SPACES = [" ", " ", "  ", "\t", "\n", "\r\n", "\xa0", "\u2003", "\u2028", "\x85"]
NUMBER_FRAGMENTS = [
    *SPACES,
    *"0145579,,..-+/",
    "000",
    "R$",
    "r$",
    "de",
    "DE 5",
    "/5",
    "avaliaÇões",
    "é",
    "_",
    "²",
]
WORD_FRAGMENTS = [
    *SPACES,
    *"-|,(_!é²ßİΣ🔥\u0301",
    "LG",
    "lg",
    "Sony",
    "APPLE",
    "Azul",
    "violeta",
    "128",
    "8",
    "gb",
    "GB",
    "x",
]
MARKUP_FRAGMENTS = [
    *(
        "<p>",
        "</p>",
        "<b>",
        "</B >",
        "<br/>",
        "<img src=x>",
        "</img>",
        "<strong>",
        "</strong>",
        "</div>",
        "</span>",
    ),
    *(
        '<div class="priceCard">',
        "<span class='a finalPrice'>",
        "<P\nCLASS = price>",
        '<i itemprop="price"/>',
    ),
    *(
        '<b class="x" title="<b class=price>">',
        "<!-- <p class=price> -->",
        "<!DOCTYPE html>",
        "<?x y?>",
        "1 < 2",
    ),
    *(
        '<script>"</p> 9,99"</script>',
        "<STYLE>a>b{}</STYLE >",
        " 1,50 ",
        "2.000",
        ",25",
        "&nbsp;",
        "&#44;",
        "&amp",
    ),
    '<script type="application/ld+json">{"offers": {"price": 3, "x": "<!-- </p>"}}</script>',
]


def generate_random_texts(fragments: list[str], max_fragments: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(3000)
    ]


def round_to_cents(digits: str) -> Decimal:
    return Decimal(digits).quantize(Decimal("0.01"), ROUND_HALF_UP)


def price(text: str) -> Decimal | None:
    digits = re.sub(r"[. ]", "", text.replace("R$", "")).replace(",", ".").strip()
    return (
        round_to_cents(digits)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", digits)
        else None
    )


def rating(text: str) -> Decimal | None:
    normalized = text.lower().replace(",", ".")
    number_pattern = r"([0-9]+(?:\.[0-9]+)?)"
    scores = re.findall(rf"{number_pattern}\s*(?:de|/)\s*5\b", normalized) + re.findall(
        rf"\b{number_pattern}\b", normalized
    )
    is_review_count = "avaliaç" in normalized and not re.search("de 5|/5", normalized)
    return (
        round_to_cents(scores[0])
        if scores and Decimal(scores[0]) <= 5 and not is_review_count
        else None
    )


def find_first_brand(title: str) -> tuple[str, int]:
    matches = (
        (brand, re.search(rf"(?i)(?<!\w){brand}(?!\w)", title)) for brand in BRANDS
    )
    return next(
        ((brand, match.end()) for brand, match in matches if match), ("Desconhecida", 0)
    )


def model(title: str) -> str:
    candidate = re.sub(
        r"\s\s+",
        " ",
        re.match(r"[^-|,(]*", title[find_first_brand(title)[1] :])[0].strip(),
    )
    return candidate if len(candidate) >= 3 else title.strip()


def variant(title: str) -> str:
    sizes = [
        size.upper() for size in re.findall(r"(?i)(?<!\w)[0-9]{2,4}\s?GB(?!\w)", title)
    ]
    colours = [
        word.title() for word in re.findall(r"\w+", title) if word.lower() in COLOURS
    ]
    return " ".join(sizes[:1] + colours[:1])


RULES = {
    money.price_from_text: (NUMBER_FRAGMENTS, price),
    ratings.parse_rating: (NUMBER_FRAGMENTS, rating),
    titles.product_brand: (WORD_FRAGMENTS, lambda title: find_first_brand(title)[0]),
    titles.product_model: (WORD_FRAGMENTS, model),
    titles.product_variant: (WORD_FRAGMENTS, variant),
    titles.product_code: (
        WORD_FRAGMENTS,
        lambda title: f"p_{hashlib.sha1(normalize_whitespace(title).lower().encode()).hexdigest():.20}",
    ),
    stores.store_code: (
        WORD_FRAGMENTS,
        lambda name: "-".join(
            re.findall(r"[^\W_]+", re.sub(r"[^\w\s-]", "", name.lower()))
        ),
    ),
}


@pytest.mark.parametrize("function", RULES, ids=lambda function: function.__name__)
def test_rule_matches_python_reference(spark, function):
    fragments, reference_fn = RULES[function]
    texts = generate_random_texts(fragments, 8)
    assert dict(zip(texts, evaluate(spark, function, texts))) == {
        text: reference_fn(text) for text in texts
    }


def test_long_texts_do_not_cause_stack_overflow(spark):
    texts = [
        "a🔥" * 100_000 + " LG",
        "1" + ".000" * 100_000 + ",00",
        "4," + "4" * 5_000,
        "x" + " \t" * 100_000 + "y",
    ]

    def apply_all_rules(text):
        results = [
            rule(text)
            for rule in (
                *RULES,
                money.find_amount,
                ratings.review_count,
                ratings.rating_label,
            )
        ]
        return array(*[substring(result.cast("string"), 1, 4) for result in results])

    results = evaluate(spark, apply_all_rules, texts)
    assert (results[0][2], results[1][0], results[2][:2], results[3][3]) == (
        "LG",
        None,
        ["4.44", "4.44"],
        "x y",
    )
