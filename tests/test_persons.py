"""Comparisons of whole people and the evidence of matches, against their reference SQL."""

from compare import data_dir
from whorl.operators.pair_scores import score_all
from whorl.operators.templates import current_templates, with_minutiae
from whorl.sources.tables import read_table


def test_probes_too_many_to_send_to_every_task(spark, monkeypatch):
    current = current_templates(read_table(spark, data_dir("sf0.001"), "templates")).where("xyt IS NOT NULL AND finger <= 2")
    side = with_minutiae(current, ["template_id", "finger"])
    sent = {tuple(r) for r in score_all(side, side, on="finger").collect()}
    monkeypatch.setattr("whorl.operators.pair_scores.BROADCAST_PROBES", 0)
    assert sent == {tuple(r) for r in score_all(side, side, on="finger").collect()}
    assert len(sent) == sum(n * n for _, n in side.groupBy("finger").count().collect())
