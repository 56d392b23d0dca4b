SELECT Date FROM all_dates
