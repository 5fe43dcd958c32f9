"""Default dates and time ranges for job parameters.

The defaults match logs that start on 2023-07-03 and were extracted on 2023-09-07 at 18:07 UTC. Jobs
never read the system clock: the scheduler passes the run date, so any past run is reproducible.
"""

from datetime import date, datetime

from feedpulse.periods import Clock, DateRange, LoadWindow, get_training_range

HISTORY_START = date(2023, 7, 3)
RUN_DATE = date(2023, 9, 7)
HISTORY = get_training_range(HISTORY_START, RUN_DATE)
POLL_TIME = datetime(2023, 9, 7, 18, 7)
REPLAY_CLOCK = Clock(datetime(2023, 7, 3), datetime(2023, 9, 7, 19))
BUCKET_WAIT_MINUTES = (0, 5, 15, 30, 60, 180, 720, 1440)
NIGHTLY_RUNS = (
    datetime(2023, 9, 4, 23),
    datetime(2023, 9, 5, 23),
    datetime(2023, 9, 6, 23),
)

DELIVERY_CUTOFF = datetime(2023, 9, 1)
DELIVERIES = (LoadWindow(until=DELIVERY_CUTOFF), LoadWindow(since=DELIVERY_CUTOFF))
DELIVERY_RUN_DATE = date(2023, 9, 10)

AA_WEEK = DateRange(date(2023, 7, 23), date(2023, 7, 29))
AB_WEEK = DateRange(date(2023, 7, 30), date(2023, 8, 5))
PRE_CAMPAIGN_PERIOD = DateRange(date(2023, 7, 3), date(2023, 8, 12))
CAMPAIGN_WEEK = DateRange(date(2023, 8, 13), date(2023, 8, 19))

SEED = 2023
