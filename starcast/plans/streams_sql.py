"""DuckDB SQL batch equivalents of the streaming jobs' final output tables."""

from starcast.plans.businesses_sql import ACTIVITY_COUNTS, CURRENT_BUSINESSES
from starcast.plans.reports_sql import BASELINE_PREDICTIONS
from starcast.plans.users_sql import HISTORY_WITH_BUSINESSES, PROFILE_MEANS

BUSINESSES_WITH_RECORD_COUNTS = f"""
SELECT * FROM (SELECT business_id, max(line_no) AS line_no, count(*) AS n_records
               FROM businesses GROUP BY business_id)
JOIN ({CURRENT_BUSINESSES}) USING (business_id)
"""

TRAINING_PROFILES = f"""
SELECT user_id, count(*) AS n_ratings, {PROFILE_MEANS}
FROM ({HISTORY_WITH_BUSINESSES}) WHERE fold = 'train' GROUP BY user_id
"""

ACTIVE_BUSINESS_ACTIVITY_COUNTS = f"""
SELECT * FROM ({ACTIVITY_COUNTS})
WHERE business_id IN (SELECT business_id FROM checkins UNION SELECT business_id FROM photos
                      UNION SELECT business_id FROM tips)
"""

MONTHLY_TIPS = """
SELECT business_id, date_trunc('month', tipped_at)::DATE AS month_start, count(*) AS n_tips,
       max(tipped_at)::DATE AS last_tip_day
FROM tips WHERE business_id IS NOT NULL AND tipped_at IS NOT NULL GROUP BY ALL
"""

ERROR_TOTALS = f"""
SELECT count(*) AS n_rows, count(stars) AS n_rated, sqrt(avg(abs_error ** 2)) AS rmse,
       count(*) FILTER (abs_error < 1) AS n_0_1,
       count(*) FILTER (abs_error >= 1 AND abs_error < 2) AS n_1_2,
       count(*) FILTER (abs_error >= 2 AND abs_error < 3) AS n_2_3,
       count(*) FILTER (abs_error >= 3 AND abs_error < 4) AS n_3_4,
       count(*) FILTER (abs_error >= 4) AS n_4_up
FROM ({BASELINE_PREDICTIONS})
"""
