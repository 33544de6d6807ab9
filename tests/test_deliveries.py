"""JSON-lines deliveries with broken lines, made up for the test."""

from revlens.plans import deliveries
from revlens.sources import schemas


def test_broken_lines_are_set_aside(spark, tmp_path):
    good = ['{"user_id":"a","text":"two\\nlines \\"q\\" é ","compliment_count":2}', '{"compliment_count":"x","user_id":"b"}', "{}"]
    bad = ['{"user_id":"c","text":"cut o', '{"user_id":"d"}{"user_id":"e"}', '{"user_id":"f"}}', '[{"user_id":"g"}]', "", "null", "7"]
    (tmp_path / "tips.json").write_text("\n".join(good + bad) + "\n", encoding="utf-8")
    rows, broken = deliveries.read_json_lines(spark, str(tmp_path / "tips.json"), schemas.TIPS)
    found = {(r.user_id, r.text, r.compliment_count) for r in rows.collect()}
    assert found == {("a", 'two\nlines "q" é ', 2), ("b", None, None), (None, None, None)}
    assert sorted(r.line for r in broken.collect()) == sorted(bad)
