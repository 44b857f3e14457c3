"""Composed jobs. Each public function takes ``(spark, source)``, where
``source`` is the folder holding the input tables, plus keyword parameters,
and returns a DataFrame; jobs that must leave a table behind write it under
the shared folder first and return what they wrote."""
