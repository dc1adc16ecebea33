"""Retailer-specific defaults. Functions accept these settings as parameters so callers can override them."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

# A fixed offset from UTC, or a time zone name such as "Europe/London".
Zone = timedelta | str
LOCAL_ZONE: Zone = timedelta(hours=1)

# Stock location names used by the ERP.
SHOP = "SP/Stock"
WAREHOUSE = "WH/Stock"
CUSTOMERS = "Customers"


@dataclass(frozen=True)
class PaymentMethods:
    """ERP names of the payment methods that the reports recognise."""

    cash: str = "Cash"
    transfer: str = "Transfer"
    pos: str = "POS"
    account: str = "Customer Account"

    @property
    def takings(self) -> dict[str, str]:
        """The payment methods that collect funds, keyed by column name."""
        return {"cash": self.cash, "transfer": self.transfer, "pos": self.pos}

    @property
    def known(self) -> dict[str, str]:
        """The `takings` methods plus the customer account, keyed by column name."""
        return {**self.takings, "account": self.account}


METHODS = PaymentMethods()


@dataclass(frozen=True)
class PackRule:
    """The pack `size` for products with a given category or unit of measure.

    `short` and `long` are (pack, loose unit) label pairs.
    """

    size: int
    short: tuple[str, str]
    long: tuple[str, str]
    category: str | None = None
    uom: str | None = None

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("a pack holds at least one unit")
        if (self.category is None) == (self.uom is None):
            raise ValueError("a pack rule names either a category or a unit")


# The trade units in use. The first matching rule applies, so the category rules take precedence over the unit rule.
PACK_RULES = (
    PackRule(
        category="SEGO", size=1, short=("Pc", "Pc"), long=("Piece(s)", "Piece(s)")
    ),
    PackRule(
        category="ASO OKE", size=8, short=("Pck", "S"), long=("Pack(s)", "Strand(s)")
    ),
    PackRule(uom="Yards", size=15, short=("B", "Y"), long=("Bundle(s)", "Yard(s)")),
)


@dataclass(frozen=True)
class Period:
    """A time interval in UTC. Each function that accepts one specifies whether the end is inclusive."""

    start: datetime
    end: datetime

    @classmethod
    def from_local(
        cls, start: datetime, end: datetime, zone: Zone = LOCAL_ZONE
    ) -> "Period":
        """Create a UTC period from local start and end times."""
        tz = ZoneInfo(zone) if isinstance(zone, str) else timezone(zone)
        return cls(start - tz.utcoffset(start), end - tz.utcoffset(end))

    @classmethod
    def since(cls, day: date) -> "Period":
        """Create an open-ended period starting at midnight UTC on `day`."""
        return cls(datetime(day.year, day.month, day.day), datetime.max)
