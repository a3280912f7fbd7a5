"""Column expressions shared by the operators; all run inside Spark's codegen."""

from roadpulse.functions.geo import haversine_metres, mercator_cell, square_cell
from roadpulse.functions.parsing import (
    clock_time,
    date_text_shape,
    instant_from_text,
    number_from_text,
)
from roadpulse.functions.time import utc_date, utc_day_of_week

__all__ = [
    "clock_time",
    "date_text_shape",
    "haversine_metres",
    "instant_from_text",
    "mercator_cell",
    "number_from_text",
    "square_cell",
    "utc_date",
    "utc_day_of_week",
]
