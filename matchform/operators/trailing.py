"""Rolling aggregates over the last N games before each date, used by all form features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchform.operators.keyed import first_rows
from matchform.sources.scratch import materialize

GAME_ORDER = ("match_date", "game_id")


def validate_window_length(length: int) -> int:
    """Return `length`, or raise if it is below 1. Spark silently returns nulls for empty windows."""
    if length < 1:
        raise ValueError(f"A window must hold at least one game, not {length}")
    return length


@dataclass(frozen=True)
class Lookback:
    """Named aggregates over the last `length` games, or all games if there are fewer.

    `size` is the name of the game count column. If `counted` is set, only rows matching that
    condition are included in the window, but every row still receives the aggregates.
    """

    length: int
    measures: Mapping[str, Column]
    size: str = "n_prior"
    counted: Column | None = None

    def __post_init__(self):
        validate_window_length(self.length)

    def over(self, window_spec: WindowSpec) -> dict[str, Column]:
        aggregates = {
            name: measure.over(window_spec) for name, measure in self.measures.items()
        }
        return {self.size: F.count("*").over(window_spec).cast("int"), **aggregates}


def before_each_day(
    games: DataFrame, entity: Sequence[str], *lookbacks: Lookback
) -> DataFrame:
    """Return one row per entity and `match_date`, with lookbacks over strictly earlier games.

    Games are ordered by `match_date`, then `game_id`. `has_several` flags entities with more than
    one row on that date; the other columns of `games` come from one of those rows.

    Windows only need the last few games of each date, so the rest are dropped before the shuffle.
    This bounds an entity's row count by its number of dates, regardless of how many games it has.
    """
    conditional_lookbacks = [
        lookback for lookback in lookbacks if lookback.counted is not None
    ]
    flag_columns = {
        f"_counts_for_{lookback.size}": lookback.counted
        for lookback in conditional_lookbacks
    }
    row_limit = max(2, *(lookback.length for lookback in lookbacks))
    group_keys = [*entity, "match_date", *flag_columns]
    pruned_df = first_rows(
        games.withColumns(flag_columns), group_keys, [F.desc("game_id")], row_limit
    )
    if conditional_lookbacks:
        pruned_df = with_lookbacks_in_place(pruned_df, entity, *conditional_lookbacks)

    # Keep the first row of each date, since all rows preceding it are from strictly earlier dates.
    entity_window = Window.partitionBy(*entity).orderBy(*GAME_ORDER)
    match_date = F.col("match_date")
    columns = {
        "_opens_day": ~F.lag(match_date).over(entity_window).eqNullSafe(match_date),
        "has_several": F.lead(match_date).over(entity_window).eqNullSafe(match_date),
    }
    for lookback in lookbacks:
        if lookback.counted is None:
            columns |= lookback.over(entity_window.rowsBetween(-lookback.length, -1))
    daily_df = pruned_df.withColumns(columns).filter("_opens_day")
    return daily_df.select(
        *games.columns, "has_several", *_output_column_names(lookbacks)
    )


def with_lookbacks(
    games: DataFrame, entity: Sequence[str], *lookbacks: Lookback
) -> DataFrame:
    """Add lookbacks over earlier dates to every row of `games`. Scales to entities of any size."""
    games = materialize(games)
    join_keys = [*entity, "match_date"]
    daily_df = before_each_day(games, entity, *lookbacks).select(
        *join_keys, *_output_column_names(lookbacks)
    )
    return games.join(daily_df, join_keys)


def with_lookbacks_in_place(
    games: DataFrame, entity: Sequence[str], *lookbacks: Lookback
) -> DataFrame:
    """Compute `with_lookbacks` without a join. Each entity's rows must fit in a single task.

    Aggregates are computed over the counted games only. The state after each date's last counted
    game is then forward-filled to rows with later dates.
    """
    entity_window = Window.partitionBy(*entity)
    match_date = F.col("match_date")
    prior_days_window = entity_window.orderBy(F.unix_date(match_date)).rangeBetween(
        Window.unboundedPreceding, -1
    )
    end_of_day_states = {}
    prior_states = {}
    output_columns = {}
    for lookback in lookbacks:
        state_column = f"_state_of_{lookback.size}"
        is_counted = F.lit(True) if lookback.counted is None else lookback.counted
        counted_first_window = entity_window.orderBy(is_counted.desc(), *GAME_ORDER)
        aggregates = lookback.over(
            counted_first_window.rowsBetween(1 - lookback.length, 0)
        )
        next_counted_date = F.lead(F.when(is_counted, match_date)).over(
            counted_first_window
        )
        is_last_of_day = is_counted & ~next_counted_date.eqNullSafe(match_date)
        fields = (value.alias(name) for name, value in aggregates.items())
        end_of_day_states[state_column] = F.when(is_last_of_day, F.struct(*fields))
        prior_states[state_column] = F.last(state_column, ignorenulls=True).over(
            prior_days_window
        )
        output_columns[lookback.size] = F.zeroifnull(F.col(state_column)[lookback.size])
        output_columns |= {
            name: F.col(state_column)[name] for name in lookback.measures
        }
    enriched_df = (
        games.withColumns(end_of_day_states)
        .withColumns(prior_states)
        .withColumns(output_columns)
    )
    return enriched_df.select(*games.columns, *output_columns)


def _output_column_names(lookbacks: Sequence[Lookback]) -> list[str]:
    return [
        name for lookback in lookbacks for name in (lookback.size, *lookback.measures)
    ]
