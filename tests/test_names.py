from hypothesis import given
from hypothesis import strategies as st

from riskloom.functions.names import clean_name, deduplicate_names, sanitize_identifiers


def test_clean_name_collapses_and_trims_non_alphanumeric_characters():
    assert (
        clean_name("prev_type_4-NOT SPECIFIED_mean") == "prev_type_4_NOT_SPECIFIED_mean"
    )
    assert clean_name("_a, (b)__") == "a_b"
    assert clean_name("Café ＩＴ") == "Caf"


def test_numeric_suffix_does_not_collide_with_later_column():
    assert sanitize_identifiers(["x y", "X/Y", "x_y_2", "😀"]) == [
        "x_y",
        "X_Y_3",
        "x_y_2",
        "column",
    ]


@given(st.lists(st.text("aA_23", max_size=4)))
def test_deduplicated_names_are_unique_and_preserve_first_occurrences(names):
    result = deduplicate_names(names)
    lowered = [name.lower() for name in names]
    assert len({name.lower() for name in result}) == len(names)
    assert all(
        result[lowered.index(name)] == names[lowered.index(name)] for name in lowered
    )
