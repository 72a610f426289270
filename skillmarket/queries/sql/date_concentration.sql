SELECT recent_jobs AS n, dated_jobs AS total, recent_pct AS pct, older_days, older_single_days FROM ${date_coverage}
