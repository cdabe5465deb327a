"""Job parameters. Each class is validated on construction, so invalid parameters fail before any Spark work."""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Iterable
from dataclasses import asdict, dataclass
from datetime import date, timedelta

# Store formats covered by receipt features, segments and category-mode labels.
MAIN_FORMATS = ("MD", "MK", "BF")

CATEGORY_COLUMNS = ("cat_l0", "cat_l1", "cat_l2")
BRAND_COLUMNS = ("maker", "brand", "product_line", "product_group")

TOTALS = ("spend", "lines", "receipts")


def require(condition: object, message: str) -> None:
    if not condition:
        raise ValueError(message)


def require_distinct(values: Iterable[Hashable], description: str) -> None:
    duplicates = [value for value, count in Counter(values).items() if count > 1]
    require(
        not duplicates, f"{description} must differ, but these repeat: {duplicates}"
    )


@dataclass(frozen=True)
class Period:
    """A date range from ``begin`` (inclusive) to ``end`` (exclusive)."""

    begin: date
    end: date

    def __post_init__(self) -> None:
        require(
            type(self.begin) is date and type(self.end) is date,
            f"a period needs two dates, got {self}",
        )
        require(
            self.begin < self.end,
            f"a period must begin before it ends, got {self.begin} to {self.end}",
        )

    @classmethod
    def before(cls, end: date, days: int) -> Period:
        return cls(end - timedelta(days=days), end)

    @classmethod
    def covering(cls, periods: Iterable[Period]) -> Period:
        begins, ends = zip(*((period.begin, period.end) for period in periods))
        return cls(min(begins), max(ends))

    @property
    def days(self) -> int:
        return (self.end - self.begin).days

    @property
    def name(self) -> str:
        """The length in whole four-week months, as used in feature names, e.g. ``3m`` for 92 days."""
        return f"{self.days // 28}m"


@dataclass(frozen=True)
class Campaign:
    """A single modeling target.

    With brands (brand mode), the target is the brands' buyers among the buyers of the categories. Without brands
    (category mode), it is the categories' buyers among all active customers. The lists are stored as entered
    because exports display them verbatim; matching ignores order, duplicates and nulls.
    """

    campaign_id: int
    categories: tuple[str | None, ...]
    brands: tuple[str | None, ...] = ()
    product_line: str | None = None
    description: str | None = None

    def __post_init__(self) -> None:
        for field in ("categories", "brands"):
            names = getattr(self, field) or ()
            object.__setattr__(
                self, field, (names,) if isinstance(names, str) else tuple(names)
            )

    @property
    def brand_mode(self) -> bool:
        return bool(self.brands)

    @property
    def category_names(self) -> tuple[str, ...]:
        return tuple(sorted(set(self.categories) - {None}))

    @property
    def brand_names(self) -> tuple[str, ...]:
        return tuple(sorted(set(self.brands) - {None}))

    @property
    def target(self) -> tuple:
        """The campaign's modeling target, excluding the product line, which affects only some labels."""
        return self.brand_mode, self.category_names, self.brand_names

    @property
    def model_key(self) -> str:
        """A human-readable key for the target."""
        key = "cat_" + ", ".join(self.category_names).lower()
        return (
            key + "_brand_" + ", ".join(self.brand_names).lower()
            if self.brand_mode
            else key
        )


@dataclass(frozen=True)
class LabelSpec:
    """Label settings. A heavy buyer's ``measure`` is at or above the given ``percentile`` of its positive values.

    A measure is ``spend``, ``lines`` or ``receipts`` suffixed with ``_base``, ``_target`` or ``_share``. Enabling
    ``product_lines`` also allows ``_product_line`` and ``_product_line_share``. If ``store_formats`` is unset,
    brand mode uses all stores and category mode uses the main formats. The three ``*_column`` fields specify the
    product columns that a campaign's categories, brands and product line are matched against.
    """

    period: Period
    measure: str = "spend_target"
    percentile: float = 30
    store_formats: tuple[str, ...] | None = None
    product_lines: bool = False
    category_column: str = "cat_l2"
    brand_column: str = "brand"
    product_line_column: str = "product_line"

    def __post_init__(self) -> None:
        suffixes = ["base", "target", "share"] + (
            ["product_line", "product_line_share"] if self.product_lines else []
        )
        measures = [f"{total}_{suffix}" for suffix in suffixes for total in TOTALS]
        require(
            self.measure in measures,
            f"unknown label measure {self.measure!r}; choose from {measures}",
        )
        require(
            0 <= self.percentile <= 100,
            f"the percentile must lie in [0, 100], got {self.percentile}",
        )
        require(
            self.category_column in CATEGORY_COLUMNS,
            f"unknown category column {self.category_column!r}",
        )
        for column in (self.brand_column, self.product_line_column):
            require(column in BRAND_COLUMNS, f"unknown brand column {column!r}")

    @property
    def definition(self) -> dict[str, object]:
        """The settings that define the label, excluding its period."""
        return {name: value for name, value in asdict(self).items() if name != "period"}


@dataclass(frozen=True)
class FeatureSpec:
    """Settings for customer features computed at the ``as_of`` date.

    ``windows`` are ordered from longest to shortest, and the first determines which customers get features. Unless
    overridden, store format features use the last window, and category and price features use the first. The home
    region uses a lookback of ``region_days`` days, ending at ``as_of`` unless ``region_open_ended`` is set.
    """

    windows: tuple[Period, ...]
    as_of: date
    store_formats: tuple[str, ...] = ("MD", "BF", "MK")
    category_levels: tuple[int, ...] = (1, 0)
    price_tiers: tuple[int, ...] = (1, 2, 3, 4)
    format_windows: tuple[Period, ...] = ()
    category_windows: tuple[Period, ...] = ()
    main_formats: tuple[str, ...] = MAIN_FORMATS
    category_column: str = "cat_l2"
    region_days: int = 60
    region_open_ended: bool = False

    def __post_init__(self) -> None:
        require(self.windows, "features need at least one window")
        for windows in (self.windows, self.format_windows, self.category_windows):
            require_distinct((window.name for window in windows), "window names")
            future_windows = [
                window
                for window in windows
                if window.end - timedelta(days=1) > self.as_of
            ]
            require(
                not future_windows,
                f"windows must not reach past the as-of date {self.as_of}: {future_windows}",
            )
        require_distinct((name.lower() for name in self.store_formats), "store formats")
        require_distinct(self.category_levels, "category levels")
        require_distinct(self.price_tiers, "price tiers")
        require(self.main_formats, "features need at least one main store format")
        levels = set(range(len(CATEGORY_COLUMNS)))
        require(
            self.category_levels and set(self.category_levels) <= levels,
            f"category levels must be among {levels}",
        )
        require(
            self.category_column in CATEGORY_COLUMNS,
            f"unknown category column {self.category_column!r}",
        )
        require(
            self.region_days > 0,
            "the home region needs at least one day to look back on",
        )

    @property
    def definition(self) -> dict[str, object]:
        """The settings that affect feature semantics but are not encoded in feature names."""
        return {
            name: getattr(self, name)
            for name in ("category_column", "region_days", "region_open_ended")
        }

    @property
    def format_periods(self) -> tuple[Period, ...]:
        return self.format_windows or self.windows[-1:]

    @property
    def category_periods(self) -> tuple[Period, ...]:
        return self.category_windows or self.windows[:1]

    @property
    def region_period(self) -> Period:
        lookback = Period.before(self.as_of, self.region_days)
        return Period(lookback.begin, date.max) if self.region_open_ended else lookback

    @property
    def period(self) -> Period:
        """The full date range needed to compute the features."""
        return Period.covering(
            [
                *self.windows,
                *self.format_periods,
                *self.category_periods,
                self.region_period,
            ]
        )


# Feature name prefixes for which each outlier mode defines bounds.
OUTLIER_FEATURES_BY_MODE = {
    "iqr": ("spend", "avg_daily_spend"),
    "default": ("spend", "avg_daily_spend", "active_days"),
}


@dataclass(frozen=True)
class OutlierSpec:
    """Rules that exclude new members and outliers in any of ``columns`` from scoring.

    Mode ``iqr`` derives bounds from quartiles. Mode ``default`` assumes log-normal spend and also bounds visits.
    ``min_tenure_days=None`` disables the tenure filter.
    """

    mode: str = "iqr"
    columns: tuple[str, ...] = ("spend_1m", "avg_daily_spend_1m")
    min_tenure_days: int | None = 90

    def __post_init__(self) -> None:
        require(
            self.mode in OUTLIER_FEATURES_BY_MODE,
            f"unknown outlier mode {self.mode!r}; choose from {[*OUTLIER_FEATURES_BY_MODE]}",
        )
        require_distinct(self.columns, "outlier columns")
        unsupported = [
            column
            for column in self.columns
            if not column.startswith(OUTLIER_FEATURES_BY_MODE[self.mode])
        ]
        require(
            not unsupported, f"outlier mode {self.mode!r} has no rule for {unsupported}"
        )


@dataclass(frozen=True)
class BoostingSpec:
    """Hyperparameters for gradient-boosted trees. Trees grow level-wise, so depth 5 gives up to 32 leaves.

    ``min_split_gain`` limits overfitting: a split must reduce its node's residual variance by at least this much.
    """

    trees: int = 200
    depth: int = 5
    learning_rate: float = 0.03
    feature_fraction: float = 0.8
    min_leaf_rows: int = 20
    bins: int = 32
    seed: int = 27
    min_split_gain: float = 0.0

    def __post_init__(self) -> None:
        require(self.min_split_gain >= 0, "the minimum split gain must not be negative")
        require(
            min(self.trees, self.depth, self.min_leaf_rows) > 0,
            "trees, depth and min_leaf_rows must be positive",
        )
        require(self.bins >= 2, "a feature needs at least two bins")
        require(0 < self.learning_rate <= 1, "the learning rate must lie in (0, 1]")
        require(
            0 < self.feature_fraction <= 1, "the feature fraction must lie in (0, 1]"
        )


@dataclass(frozen=True)
class TrainingSpec:
    """Training job settings, excluding sources and campaigns."""

    labels: LabelSpec
    features: FeatureSpec
    brand_model: BoostingSpec = BoostingSpec(trees=200)
    category_model: BoostingSpec = BoostingSpec(trees=400)
    holdout_fraction: float = 0.2
    split_seed: int = 27
    min_rows_per_label: int = 5
    max_regions: int = 100
    region_coverage: float = 1.0

    def __post_init__(self) -> None:
        require(
            0 < self.holdout_fraction < 1,
            "the held-back fraction must lie strictly between 0 and 1",
        )
        require(
            self.min_rows_per_label * self.holdout_fraction >= 1,
            "min_rows_per_label leaves no row to hold back",
        )
        require(
            self.max_regions > 0 and 0 < self.region_coverage <= 1,
            "the region dictionary would always be empty",
        )
        same_category_column = (
            self.labels.category_column == self.features.category_column
        )
        require(
            same_category_column,
            "labels and features must read campaign categories from the same column",
        )

    def model_for(self, campaign: Campaign) -> BoostingSpec:
        return self.brand_model if campaign.brand_mode else self.category_model


@dataclass(frozen=True)
class ScoringSpec:
    """Scoring job settings, excluding sources and campaigns.

    ``audience`` is a table name or SQL query. If ``model_version`` is unset, the latest saved models are used.
    """

    features: FeatureSpec
    audience: str = "audience"
    outliers: OutlierSpec = OutlierSpec(min_tenure_days=60)
    model_version: str | None = None
