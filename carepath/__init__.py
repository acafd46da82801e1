"""carepath: referral worklist analytics on Apache Spark.

The library turns health-record reporting extracts (referrals, orders,
encounters, appointments, diagnoses, procedure history and coverage
membership) into a worklist of recent referrals whose orders are active
but not yet scheduled.  Every step is a lazy Spark DataFrame so that
Catalyst can push filters into the Parquet scans, prune columns and pick
join strategies; nothing is collected to the driver.

Layout:

* ``carepath.config``     -- run parameters (run date, lookbacks, exclusion lists)
* ``carepath.schemas``    -- declared schemas of every source table
* ``carepath.sources``    -- reading, validating, staging and writing tables
* ``carepath.functions``  -- column expressions (dates, text comparison)
* ``carepath.operators``  -- reusable DataFrame operators (filters, joins, ranking)
* ``carepath.plans``      -- the worklist datasets built from those operators
* ``carepath.streaming``  -- keeping the worklist current as appointments arrive
* ``carepath.jobs``       -- named jobs of the form ``job(spark, folder)``
"""

from carepath.config import WorklistConfig

__all__ = ["WorklistConfig"]
