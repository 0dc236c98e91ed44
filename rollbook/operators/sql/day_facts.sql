SELECT * FROM ${all_day_facts} WHERE school_date >= DATE '2022-02-09'
