"""Three synthetic CDC batches that cover every merge clause and the cases where the merge strategies differ."""

from tests.support.rows import change

BATCHES = [
    [
        change(1, "r", 3, "Cid", 5),
        change(2, "c", 1, "Ann", 10),
        change(3, "c", 2, "Bob", 11),
        change(4, "c", 4, "Dee", 12),
        change(5, "u", 4, "Dee2", 13, was="Dee"),
        change(6, "c", 5, "Eve", 14),
        change(7, "d", 5, "Eve", 15),
        change(8, "c", None, "Nobody", 16),
    ],
    [
        change(9, "u", 1, "Ann2", 20, was="Ann"),
        # Key deleted and recreated within one batch.
        change(10, "d", 2, "Bob", 21),
        change(11, "c", 2, "Bob2", 22),
        change(12, "u", 3, "Cid2", 23, was="Cid"),
        # Update that sets the name to null.
        change(13, "u", 4, None, 24, was="Dee2"),
    ],
    [
        # Late-arriving update, older than every other change for its key.
        change(14, "u", 1, "Stale", 9, was="Ann"),
        change(15, "d", 3, "Cid2", 30),
        # Two changes with the same timestamp.
        change(16, "c", 6, "Fay", 31),
        change(17, "u", 6, "Fay2", 31, was="Fay"),
    ],
]
FULL_CHANGE_LOG = [envelope for batch in BATCHES for envelope in batch]

THREE_CLAUSE_VERSIONS = [
    {1: "Ann", 2: "Bob", 4: "Dee2"},
    {1: "Ann2", 2: "Bob", 3: "Cid2", 4: "Dee2"},
    {1: "Stale", 2: "Bob", 4: "Dee2", 6: "Fay2"},
]
EXPECTED_FINAL_STATE = {1: "Ann2", 2: "Bob2", 4: None, 6: "Fay2"}
