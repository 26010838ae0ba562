SELECT domain, region, request_count FROM month_usage
