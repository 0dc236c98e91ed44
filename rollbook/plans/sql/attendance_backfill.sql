SELECT * FROM ${backfilled_history} WHERE school_date >= DATE '2022-02-09'
