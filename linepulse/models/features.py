"""Features shared by several models. Each is numeric, roughly unit scale and never null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linepulse.feeds.vehicles import is_stationary
from linepulse.functions.times import epoch_to_local_ntz
from linepulse.functions.values import column, holds

# Local hours of the morning and afternoon peak, Monday to Friday.
RUSH_HOURS = (6, 7, 8, 15, 16, 17)
# Transport modes that do not share their right of way with road traffic.
GRADE_SEPARATED_MODES = ("train", "metro")

# Weather observation columns required by `weather_features`.
WEATHER_COLUMNS = ("weather_main", "temperature", "wind_speed")
# Position columns required by `motion_features`.
MOTION_COLUMNS = ("lateness", "speed", "drst_status")


def indicator(condition: Column) -> Column:
    return holds(condition).cast("double")


def scale_feature(value: Column | str, unit: float, knee: float = 5.0) -> Column:
    """Scale the value by `unit`, mapping null to 0. Growth is logarithmic beyond `knee` units."""
    return knee * F.asinh(F.coalesce(column(value) / (unit * knee), F.lit(0.0)))


def calendar_features(time_col: str) -> dict[str, Column]:
    local_time = epoch_to_local_ntz(time_col)
    is_weekend = F.weekday(local_time) >= 5
    return {
        "weekend": indicator(is_weekend),
        "rush_hour": indicator(~is_weekend & F.hour(local_time).isin(*RUSH_HOURS)),
    }


def weather_features() -> dict[str, Column]:
    return {
        "rain": indicator(F.col("weather_main") == "Rain"),
        "snow": indicator(F.col("weather_main") == "Snow"),
        "frost": indicator(F.col("temperature") < 0),
        "wind": scale_feature("wind_speed", 5),
    }


def mode_features() -> dict[str, Column]:
    return {
        "own_track": indicator(F.col("transport_mode").isin(*GRADE_SEPARATED_MODES))
    }


def motion_features() -> dict[str, Column]:
    return {
        "behind": scale_feature("lateness", 100),
        "pace": scale_feature("speed", 10),
        "standing": indicator(is_stationary()),
    }
