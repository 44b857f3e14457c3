"""The validation report over small tables."""

from panelcast.plans import forecasting


def test_report_forecasts_once(spark, sf001, monkeypatch):
    calls, backtest = [], forecasting.backtest
    monkeypatch.setattr(forecasting, "backtest", lambda *args: calls.append(1) or backtest(*args))
    rows = {r["section"]: r["rows"] for r in forecasting.validation_report(spark, sf001).collect()}
    assert len(calls) == 1
    assert rows["scores"] == 2  # the months after the first origin that have counts
    assert rows["category_rollup"] > 0 and rows["ward_rollup"] > 0
