"""Session settings that force a specific execution strategy regardless of input size."""

from gaugeline.plans.lookups import MAX_GROUP_ROWS_KEY
from gaugeline.plans.sizing import SMALL_INPUT_ROWS_KEY

SMALL_INPUT_LAYOUT = {SMALL_INPUT_ROWS_KEY: str(10**30)}

# Forces small test inputs through the large-scale code paths: key splitting, chunking and salted joins.
DISTRIBUTED_LAYOUT = {
    SMALL_INPUT_ROWS_KEY: "0",
    MAX_GROUP_ROWS_KEY: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
