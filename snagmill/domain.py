"""Domain constants for the reporting service."""

# Report categories and severities, in the order of their warehouse keys.
CATEGORIES = (
    "Network",
    "Infrastructure",
    "Cleanliness",
    "Canteen",
    "Electrical",
    "Lab Equipment",
    "Water",
    "Other",
)
SEVERITIES = ("Low", "Medium", "High", "Critical")

# Statuses of unresolved reports, and the live risk levels that count as urgent.
OPEN_STATUSES = ("Open", "Verified", "In Progress", "Escalated")
URGENT_RISKS = ("CRITICAL", "HIGH")

# Location hierarchy columns, coarsest first, for the batch tables and the live store.
LOCATION_COLUMNS = ("campus", "zone", "facility", "floor", "room")
LIVE_LOCATION_COLUMNS = ("zone", "facility", "floor_name", "room_name")
LOCATION_ATTRIBUTES = ("facility_type", "latitude", "longitude")
UNSPECIFIED = "Unspecified"

# Bands map label -> (min, max), with both bounds inclusive.
TIME_BANDS = {
    "8-10": (7, 10),
    "10-12": (11, 12),
    "12-2": (13, 14),
    "2-4": (15, 16),
    "4-7": (17, 19),
}
OCCUPANCY_BANDS = {"Low": (0, 40), "Medium": (41, 70), "High": (71, 100)}
HUMIDITY_BANDS = {"Low": (0, 50), "Medium": (51, 70), "High": (71, 100)}
DEFAULT_BAND = "other"

DEFAULT_OCCUPANCY = 55

# Text models use folds 0-2 for training, fold 3 for validation and fold 4 for a single final test.
VALIDATION_FOLD = 3
TEST_FOLD = 4

SEED = 313
