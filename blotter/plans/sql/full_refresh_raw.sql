-- After a full refresh, the raw table is the new extract and nothing else.
FROM raw_incidents
