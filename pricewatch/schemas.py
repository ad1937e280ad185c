"""Schemas of the tables that the jobs read and write.

The columns keep the Portuguese names that snapshots and warehouses use: fornecedor is the store,
produto the product title, preco the price, avaliacao the rating, frete the shipping, prazo the delivery
time and data_coleta the collection time. Timestamps are in local time, without a time zone.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
NUMBER = DoubleType()
MONEY = DecimalType(18, 2)
RATING = DecimalType(3, 2)
TIME = TimestampNTZType()

# Maximum lengths of the warehouse's string columns, in code points.
NAME_LENGTH = 255
CODE_LENGTH = 100
URL_LENGTH = 500
DELIVERY_LENGTH = 100


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by the named columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def empty_frame(spark: SparkSession, df_schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], df_schema).limit(0)


PAGE_FETCHES = schema(
    fetch_id=ID, url=TEXT, html=TEXT, fetched_at=TIME, duracao_s=NUMBER, erro=TEXT
)
PRICE_CHECKS = schema(fetch_id=ID, checked_price=MONEY)

WATCHLIST_FILES = schema(file_name=TEXT, file_bytes=BinaryType())
SNAPSHOT_FILES = schema(file_name=TEXT, landed_at=TIME, file_bytes=BinaryType())

SNAPSHOT = schema(
    produto=TEXT,
    url=TEXT,
    fonte_coluna=TEXT,
    preco=TEXT,
    preco_num=NUMBER,
    fornecedor=TEXT,
    seller=TEXT,
    avaliacao=TEXT,
    avaliacoes_qtd=NUMBER,
    frete_valor=TEXT,
    frete_prazo=TEXT,
    frete_metodo=TEXT,
    data_coleta=TEXT,
    duracao_s=NUMBER,
    status=TEXT,
    erro=TEXT,
    preco_debug=TEXT,
)
SNAPSHOT_FILE_COLUMNS = schema(SNAPSHOT, preco_fontes=TEXT)
SNAPSHOT_ROWS = schema(schema(row_id=ID, source_file=TEXT), SNAPSHOT)

STORES = schema(id_fornecedor=ID, name=TEXT, code=TEXT)
SELLERS = schema(id_seller=ID, name=TEXT, fk_fornecedor=ID)
PRODUCTS = schema(id_product=ID, brand=TEXT, code=TEXT, model=TEXT, variante=TEXT)
LISTINGS = schema(
    id_list=ID,
    url=TEXT,
    price=MONEY,
    avaliacao=RATING,
    frete_price=MONEY,
    prazo_entrega=TEXT,
    created_at=TIME,
    fk_product=ID,
    fk_seller=ID,
    fk_fornecedor=ID,
)

# Lineage columns, stored with each streamed listing to trace it back to its source record.
SOURCE = schema(file_name=TEXT, row_no=IntegerType())

TITLE_CHECKS = schema(check_id=ID, title_a=TEXT, title_b=TEXT, same_good=BooleanType())

# The watchlist is intentionally omitted because its columns are user-defined.
TABLES = {
    "watchlist_files": WATCHLIST_FILES,
    "page_fetches": PAGE_FETCHES,
    "price_checks": PRICE_CHECKS,
    "snapshot_files": SNAPSHOT_FILES,
    "snapshot_rows": SNAPSHOT_ROWS,
    "title_checks": TITLE_CHECKS,
    "fornecedores": STORES,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "listings": LISTINGS,
}


@dataclass(frozen=True)
class StarSchema:
    """A point-in-time view of the four warehouse tables. ``listings`` also has ``date`` and ``month``.

    Only id uniqueness is enforced: natural keys may be duplicated and foreign keys may be orphaned.
    """

    stores: DataFrame
    sellers: DataFrame
    products: DataFrame
    listings: DataFrame
