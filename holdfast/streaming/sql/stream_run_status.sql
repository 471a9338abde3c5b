FROM {{last_run_status}}
