"""Chronological ordering and train/test splitting. Records are sorted by date (nulls last), then by record ID."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.operators.ordering import add_row_numbers
from cohortwatch.operators.ranks import compute_order_statistics
from cohortwatch.schema import DATE, RECORD_ID
from cohortwatch.session import create_small_dataframe

TRAIN_FRACTION = 0.8
TRAIN = "train"
TEST = "test"

# (days since the Unix epoch, record count). The day is None for records with a null date.
DayCount = tuple[int | None, int]


def chronological_order() -> list[Column]:
    """Return the sort expressions that order records chronologically."""
    return [F.asc_nulls_last(DATE), F.asc(RECORD_ID)]


def _train_size(records: int, fraction: float) -> int:
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The train fraction must lie between 0 and 1, not {fraction}."
        )
    return int(Fraction(str(fraction)) * records)


def _as_date(epoch_day: int | None) -> Column:
    return F.date_from_unix_date(F.lit(epoch_day))


def _count_records_by_day(records: DataFrame) -> list[DayCount]:
    """Collect daily record counts in date order. The result size is bounded by the number of distinct dates."""
    counts = records.groupBy(F.unix_date(DATE)).count().collect()
    return sorted(map(tuple, counts), key=lambda entry: (entry[0] is None, entry[0]))


def _skip_records(day_counts: list[DayCount], records: int) -> list[DayCount]:
    """Return the daily counts that remain after skipping the first ``records`` records."""
    for index, running_total in enumerate(accumulate(count for _, count in day_counts)):
        if running_total > records:
            return [
                (day_counts[index][0], running_total - records),
                *day_counts[index + 1 :],
            ]
    return []


@dataclass(frozen=True)
class Holdout:
    """A holdout set of a table's latest records, defined by date and ID predicates that push down to Parquet."""

    records: int
    days: list[DayCount]
    first_id: int | None

    def on_days(self, limit: int | None = None) -> Column:
        """Return a date predicate covering all holdout records, or the earliest ``limit`` of them."""
        if not self.days:
            return F.lit(False)
        date, first_day = F.col(DATE), self.days[0][0]
        if first_day is None:
            return date.isNull()
        remaining_days = _skip_records(
            self.days, self.records if limit is None else limit
        )
        if remaining_days and remaining_days[0][0] is not None:
            return date.between(_as_date(first_day), _as_date(remaining_days[0][0]))
        return date.isNull() | (date >= _as_date(first_day))

    @property
    def is_test(self) -> Column:
        """Whether a record is in the holdout set."""
        if not self.days:
            return F.lit(False)
        on_first_day = F.col(DATE).eqNullSafe(_as_date(self.days[0][0]))
        return self.on_days() & (~on_first_day | (F.col(RECORD_ID) >= self.first_id))

    @property
    def split(self) -> Column:
        """The split label: 'train' or 'test'."""
        return F.when(self.is_test, TEST).otherwise(TRAIN)

    def first_rows(self, records: DataFrame, limit: int) -> DataFrame:
        """Return the earliest ``limit`` holdout records, scanning only the required date range."""
        return first_rows(records.filter(self.is_test & self.on_days(limit)), limit)


def find_holdout(records: DataFrame, fraction: float = TRAIN_FRACTION) -> Holdout:
    """Find the holdout boundary after the first floor(fraction * n) records, without sorting or shuffling them."""
    day_counts = _count_records_by_day(records)
    total = sum(count for _, count in day_counts)
    test_days = _skip_records(day_counts, _train_size(total, fraction))
    if not test_days:
        return Holdout(total, [], None)
    boundary_day, day_test_count = test_days[0]
    day_total = dict(day_counts)[boundary_day]
    ids = records.filter(F.col(DATE).eqNullSafe(_as_date(boundary_day))).select(
        RECORD_ID
    )
    return Holdout(
        total,
        test_days,
        compute_order_statistics(
            ids, lambda _: [day_total - day_test_count], day_total
        )[RECORD_ID][0],
    )


def first_rows(records: DataFrame, limit: int) -> DataFrame:
    """Return the earliest ``limit`` records."""
    return records.orderBy(*chronological_order()).limit(limit)


def select_explanation_rows(
    records: DataFrame, limit: int, background_size: int
) -> DataFrame:
    """Select and index the earliest ``limit`` holdout records, flagging the first ``background_size`` as background."""
    earliest_df = find_holdout(records).first_rows(records, limit)
    test_index = (
        F.row_number().over(Window.orderBy(*chronological_order())).cast("long") - 1
    )
    return earliest_df.withColumn("test_index", test_index).withColumn(
        "is_background", F.col("test_index") < background_size
    )


def chronological_index(records: DataFrame) -> DataFrame:
    """Add ``row_index``, each record's zero-based position in chronological order."""
    return add_row_numbers(records, chronological_order(), "row_index")


def chronological_split(
    records: DataFrame, fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add ``row_index`` and ``split``. ``find_holdout`` is much cheaper if the index is not needed."""
    is_train = F.col("row_index") < _train_size(records.count(), fraction)
    return chronological_index(records).withColumn(
        "split", F.when(is_train, TRAIN).otherwise(TEST)
    )


def whole_day_cutoff(records: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Return the inclusive cutoff date covering ``fraction`` of the dated records, and the resulting split sizes."""
    day_counts = _count_records_by_day(records)
    dated_counts = [entry for entry in day_counts if entry[0] is not None]
    total = sum(count for _, count in day_counts)
    cutoffs = []
    if dated_counts:
        cutoff = _skip_records(
            dated_counts,
            _train_size(sum(count for _, count in dated_counts), fraction) - 1,
        )[0][0]
        train_count = sum(count for day, count in dated_counts if day <= cutoff)
        cutoffs.append((cutoff, train_count, total - train_count, total))
    schema = "cutoff_date int, train_rows long, test_rows long, records long"
    return create_small_dataframe(records.sparkSession, cutoffs, schema).withColumn(
        "cutoff_date", F.date_from_unix_date("cutoff_date")
    )
