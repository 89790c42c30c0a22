"""riskfold: credit-risk data preparation on Spark.

Turns raw loan-ledger, customer and clickstream tables into model-ready
layers: cleaned (silver) tables, a default label store and a customer feature
store, with reports and monitoring over them. Everything is lazy DataFrame
code run by Spark; see the README for the list of jobs.
"""
