"""Query plans: functions of (spark, folder) over a data set, with SQL forms, and the report jobs."""
