"""Names of all warehouse tables managed by the library, grouped by layer."""

from blotter.storage.warehouse import TableName

RAW = TableName("raw", "raw_incidents")
ARCHIVE = TableName("raw", "delivery_archive")

REJECTED_LINES = TableName("quarantine", "rejected_lines")
UNPARSEABLE_DATES = TableName("quarantine", "unreadable_dates")
UNPARSEABLE_DELIVERIES = TableName("quarantine", "unreadable_deliveries")
UNPARSEABLE_VALUES = TableName("quarantine", "unreadable_values")

STAGED = TableName("staging", "stage_incidents")
STAGED_BY_YEAR = TableName("staging", "incidents_by_year")
STAGED_DELIVERIES = TableName("staging", "staged_deliveries")
CURRENT_INCIDENTS = TableName("staging", "current_incidents")

DIM_DATE = TableName("dimensions", "dim_date")
DIM_CRIME_TYPE = TableName("dimensions", "dim_crime_type")
DIM_LOCATION = TableName("dimensions", "dim_location")
DIM_CASE = TableName("dimensions", "dim_case")
CASE_HISTORY = TableName("dimensions", "case_history")

FACT = TableName("facts", "fact_incidents")
FACT_PER_INCIDENT = TableName("facts", "fact_one_row_per_incident")

WIDE_INCIDENTS = TableName("reports", "wide_incidents")
DASHBOARD_CUBE = TableName("reports", "dashboard_cube")
DAILY_DISTRICT_COUNTS = TableName("reports", "daily_district_counts")
VIOLENT_ALERTS = TableName("reports", "violent_alerts")
ARREST_CHANGES = TableName("reports", "arrest_changes")
BLOCK_BURSTS = TableName("reports", "block_bursts")

TEST_RESULTS = TableName("monitoring", "test_results")
LOADED_FILES = TableName("monitoring", "loaded_files")
DELIVERY_QUALITY = TableName("monitoring", "delivery_quality")

# Parsed raw rows, persisted for reuse by a build's models and on restart.
TYPED_ROWS = TableName("state", "typed_incidents")

# Streaming state persisted between micro-batches.
COUNTED_VERSIONS = TableName("state", "counted_versions")
KNOWN_INCIDENTS = TableName("state", "known_incidents")
ARREST_STATE = TableName("state", "held_arrests")
APPLIED_ARRESTS = TableName("state", "applied_arrests")
BLOCK_EVENTS = TableName("state", "block_events")
SLOT_AGGREGATES = TableName("state", "slot_tallies")
RETIMED_EVENTS = TableName("state", "retimed_events")

STAR_MODELS = (STAGED, DIM_DATE, DIM_CRIME_TYPE, DIM_CASE, DIM_LOCATION, FACT)
