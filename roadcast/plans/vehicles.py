"""The three wheel classes used to group accident and traffic counts."""

# Maps each wheel class to its display name.
WHEEL_CLASSES = {
    "lt4": "Less than 4 wheels",
    "eq4": "4 wheels",
    "gt4": "More than 4 wheels",
}
WHEEL_COLUMNS = [f"wheels_{wheel_class}" for wheel_class in WHEEL_CLASSES]
TOTAL_COLUMNS = [f"total_{wheel_class}" for wheel_class in WHEEL_CLASSES]
