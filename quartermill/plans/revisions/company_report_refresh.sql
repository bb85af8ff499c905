-- uses: company_report_on_arrivals_99991231
FROM company_report_on_arrivals_99991231
