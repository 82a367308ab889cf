"""Command line: run one job or report over a folder of Parquet tables.

    python -m refinery retail_warehouse --data /data --out /out/warehouse
    python -m refinery word_count --data /data --out /out/words --format csv

On a cluster, ship the package (``--py-files``) and submit this file with the
same arguments; cluster settings come from the launcher.

The folder holds the input tables as ``<name>.parquet`` (retail_sales,
employees, employees_dirty, transactions_raw, customer_profiles,
customer_transactions, customer_locations, staff_drops, text_lines,
partial_counts, landed_files). Job zones are written below the session's
``spark.checkpoint.dir``; the result is written to ``--out`` when given,
otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from refinery.plans import customer_base, customers, employee_repair, landing, payroll, retail, shoppers, staff, transactions, words

JOBS = {
    "retail_warehouse": retail.warehouse_query,
    "retail_category_age_summary": retail.summary_query,
    "retail_summary_approx": retail.summary_approx_query,
    "retail_enrichment": retail.enrichment_query,
    "retail_archive": retail.archive_query,
    "retail_top_customers": retail.top_customers_query,
    "retail_numeric_profile": retail.numeric_profile_query,
    "retail_numeric_profile_approx": retail.numeric_profile_approx_query,
    "retail_column_info": retail.column_info_query,
    "retail_null_counts": retail.null_counts_query,
    "department_payroll": payroll.payroll_query,
    "employee_warehouse": payroll.warehouse_query,
    "employee_quality_report": payroll.quality_report_query,
    "employee_repair": employee_repair.repair_query,
    "employee_repair_report": employee_repair.repair_report_query,
    "transaction_cleanse": transactions.cleanse_query,
    "transaction_contract_report": transactions.contract_report_query,
    "transaction_quality_report": transactions.quality_report_query,
    "monthly_transaction_summary": transactions.monthly_summary_query,
    "customer_merge": customers.merge_query,
    "customer_merge_quality_report": customers.merge_report_query,
    "customer_overview": customer_base.overview_query,
    "customer_retention": customer_base.retention_query,
    "customer_mailing_list": shoppers.mailing_list_query,
    "customer_duplicate_accounts": shoppers.duplicate_accounts_query,
    "customer_location_history": shoppers.location_history_query,
    "customer_segmentation": shoppers.segmentation_query,
    "products_bought_together": shoppers.bought_together_query,
    "transaction_revenue_risk": shoppers.revenue_risk_query,
    "staff_csv_cleanse": staff.staff_csv_cleanse_query,
    "word_count": words.word_count_query,
    "word_count_merge": words.word_count_merge_query,
    "csv_file_profile": landing.csv_file_profile_query,
    "profile_and_load": landing.profile_and_load_query,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="refinery", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder holding the input <table>.parquet files")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)

    # batch runs need no web UI; keep it off unless the launcher turned it on
    spark = SparkSession.builder.appName(f"refinery-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = JOBS[args.job](spark, args.data)
    if args.out:
        writer = result.write.mode("overwrite")
        (writer.option("header", "true").csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
