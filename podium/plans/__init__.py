"""The ingestion job and the reports, as functions of DataFrames.

* ``ingest``        - raw sources to the published games, nocs and entries;
* ``medals``        - medal tables, winners, podiums, progressions, ranks;
* ``participation`` - entries, committees and gender balance over time;
* ``programme``     - sports and events held, programme changes;
* ``lookups``       - choices and captions offered to report users;
* ``quality``       - orphans, repeats, control totals, code audits;
* ``raw_tables``    - cleaned raw tables, late editions in the raw layout;
* ``careers``       - athlete careers, top athletes, teammate networks, ages;
* ``explore``       - sketches, percentiles, samples, heavy hitters;
* ``models``        - medal likelihood and gender imputation (Spark ML);
* ``bundle``        - the reporting job writing every report for one choice;
* ``sql_context``, ``sql_statements`` - the reports stated in plain SQL.
"""
