"""Test edge cases in revert detection."""

from changeflow.analytics import moderation
from tests.builders import NOON, history
from tests.comparison import to_multiset


def test_revert_detection_handles_duplicate_and_incomplete_edits(spark):
    def make_revert_pair(title, **overrides):
        base_edit = {
            "type": "edit",
            "wiki": "a",
            "title": title,
            "timestamp": NOON,
            "user": "Ann",
        }
        reverted_edit = {
            **base_edit,
            "revision": {"new": 1},
            "length": {"old": 5, "new": 9},
        }
        reverting_edit = {
            **base_edit,
            "user": "Bo",
            "revision": {"old": 1, "new": 2},
            "length": {"new": 5},
        }
        return [reverted_edit, {**reverting_edit, **overrides}]

    rows = [
        *make_revert_pair("", timestamp=NOON + 7, bot=True),
        *make_revert_pair("No new revision", revision={"old": 1}),
        *make_revert_pair(None),
        *make_revert_pair("Other wiki", wiki="b"),
        *make_revert_pair("Same user", user="Ann"),
        *make_revert_pair("No user", user=None),
        *make_revert_pair("No time", timestamp=None),
        *make_revert_pair("No length", length=None),
        *make_revert_pair("No revision", revision=None),
        {},
    ]
    assert to_multiset(moderation.reverts(history(spark, *rows, *rows))) == to_multiset(
        [
            ("a", "", 1, 2, "Ann", "Bo", 7, True),
            ("a", "No new revision", 1, None, "Ann", "Bo", 0, False),
        ]
    )
