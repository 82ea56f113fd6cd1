SELECT * FROM ${data_quality_report} WHERE category NOT IN ('Missing by Column', 'Date Range')
