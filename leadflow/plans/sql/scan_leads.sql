SELECT * FROM lead_report
