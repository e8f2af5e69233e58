"""Query plans over a folder of landed tables: one function per query.

Each function takes ``(spark, folder)``, reads the tables it needs from that
folder and returns the query's DataFrame. A ``.sql`` file of the same name in
this package states the same result in plain SQL over the tables as views;
the test suite compares the two.
"""
