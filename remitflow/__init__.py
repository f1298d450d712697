"""remitflow: claim-denial analytics over X12 835 remittances, built on Spark DataFrames.

The package turns raw 835 remittance files into claim, service-line and adjustment
tables, keeps a claims store current with last-write-wins upserts, joins reason,
remark and procedure intelligence, estimates the money that can be won back and
produces ranked reports, rollups, reconciliations and routed work queues.

Layout:
  sources/    reading tables and remittance files, writing report files
  functions/  Column helpers (amounts, dates, code lists)
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs: read tables from a folder and return a result
  streaming/  incremental loads with Structured Streaming
"""

AS_OF = "2025-07-01 12:00:00"
