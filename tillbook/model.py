"""The retail data model: the four source feeds and the four tables published from them.

Some column names are misleading: ``amount`` is a quantity, ``price`` a unit price, ``products_price`` a line
total and ``cart_price`` a cart total. Currency conversion happens only in ``analytics.currency``.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INTEGER = LongType()
DATE = DateType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

INTERNAL = "INTERNE"
EXTERNAL = "EXTERNE"
CURRENCY_OF_SOURCE = {INTERNAL: "EUR", EXTERNAL: "USD"}
HOME_CURRENCY = CURRENCY_OF_SOURCE[INTERNAL]

ACTIVE = "active"
INACTIVE = "inactive"

# A line's position in the transactions feed. "First" always means the lowest value of this column.
LINE_NO = "line_no"
# A line's arrival timestamp in UTC. Not guaranteed to increase with the line number.
RECEIVED_AT = "received_at"


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in keyword argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Feed:
    """A source feed.

    Attributes:
        name: The feed's name in deliveries and file listings.
        table: The raw table that stores the feed as strings.
        file_pattern: The glob for the feed's files in a delivery folder. A subfolder called ``name`` also matches.
        schema: The feed's columns and the types that the raw strings are cast to.
        record_tag: The XML row tag, or None for a CSV feed.
    """

    name: str
    table: str
    file_pattern: str
    schema: StructType
    record_tag: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]


_CLIENT_SCHEMA = schema_of(
    client_id=TEXT, name=TEXT, age=INTEGER, sexe=TEXT, opening_date=DATE, status=TEXT
)
_PRODUCT_SCHEMA = schema_of(
    product_id=TEXT, product_name=TEXT, product_price=MONEY, price_date=DATE
)
_LINE_SCHEMA = schema_of(
    trsx_id=TEXT,
    date=DATE,
    client_id=TEXT,
    cart_id=TEXT,
    product_id=TEXT,
    amount=INTEGER,
    price=MONEY,
    products_price=MONEY,
    cart_price=MONEY,
)

CLIENT_FEED = Feed("client_xml", "raw_client", "client*.xml", _CLIENT_SCHEMA, "Client")
INTERNAL_FEED = Feed("product_csv", "raw_product_csv", "product*.csv", _PRODUCT_SCHEMA)
EXTERNAL_FEED = Feed(
    "product_xml", "raw_product_xml", "product*.xml", _PRODUCT_SCHEMA, "Product"
)
LINE_FEED = Feed(
    "transactions_csv", "raw_transactions", "transactions*.csv", _LINE_SCHEMA
)
FEEDS = (CLIENT_FEED, INTERNAL_FEED, EXTERNAL_FEED, LINE_FEED)

CLIENT = "CLIENT"
PRODUIT = "PRODUIT"
PANIER = "PANIER"
LIGNE_PANIER = "LIGNE_PANIER"

# The name that data quality rules use for the typed transactions feed.
TRANSACTIONS = "TRANSACTIONS"

# The published tables, parents before children. Each table's primary key is its first column.
TABLE_SCHEMAS = {
    CLIENT: _CLIENT_SCHEMA,
    PRODUIT: schema_of(
        product_id=TEXT,
        product_name=TEXT,
        product_price_original=MONEY,
        currency_original=TEXT,
        price_date=DATE,
        product_source=TEXT,
    ),
    PANIER: schema_of(cart_id=TEXT, date=DATE, cart_price=MONEY, client_id=TEXT),
    LIGNE_PANIER: schema_of(
        trsx_id=TEXT,
        amount=INTEGER,
        price=MONEY,
        products_price=MONEY,
        cart_id=TEXT,
        product_id=TEXT,
    ),
}
TABLE_COLUMNS = {name: schema.fieldNames() for name, schema in TABLE_SCHEMAS.items()}
TABLE_KEYS = {name: columns[0] for name, columns in TABLE_COLUMNS.items()}

Tables = Mapping[str, DataFrame]
FeedRows = Mapping[Feed, DataFrame]


class TypedFeeds(NamedTuple):
    """The feeds cast to their declared types, with the two product feeds merged into one catalog."""

    clients: DataFrame
    catalog: DataFrame
    lines: DataFrame
