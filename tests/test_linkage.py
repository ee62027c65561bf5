"""Test record linkage between season records and box score player IDs. Player names are fictional."""

from tallyhouse.plans.league.linkage import player_name_linkage
from tests.support import assert_rows_equal, query, collect_sorted_rows, write_sources


def test_classifies_each_match_type(spark, tmp_path):
    roster = [
        (1, "Zoë Marlin", 2001),
        (1, "Zoë Marlin", 2002),
        (1, "Zoë Marlin ", 2003),
        (2, "Karl Ostrow", 2001),
        (3, "Jo Twin", 2001),
        (4, "Jo Twin", 2001),
        (4, "Jo Twin", 2002),
        (5, "Ben Hale", 2001),
    ]
    expected = [
        ("Zoë Marlin", 2000, 1, "other_period", "New", None),
        ("Zoë Marlin", 2001, 1, "exact", "Continued Playing", 1),
        (" ZOË  MARLIN", 2002, 1, "normalised", "Continued Playing", 1),
        ("Zoe Marlin", 2003, 1, "normalised", "Continued Playing", 1),
        ("Zoë Marlin", 2005, 1, "other_period", "Returned from Retirement", None),
        ("Carl Ostrow", 2001, 2, "one_edit", "New", 2),
        ("Jo Twin", 2001, None, "ambiguous", "New", None),
        ("Jo Twin", 2002, 4, "exact", "New", 4),
        ("Ben Hale", 2001, 5, "exact", "New", 5),
        ("Ben Hall", 2001, None, "unmatched", "New", None),
        ("", 2001, None, "unmatched", "New", None),
    ]
    source_dir = write_sources(
        tmp_path,
        games=[{"game_id": season, "season": season} for season in (2001, 2002, 2003)],
        game_details=[
            {
                "game_id": season,
                "player_id": player_id,
                "player_name": name,
                "pts": player_id,
            }
            for player_id, name, season in roster * 2
        ],
        player_seasons=[row[:2] for row in expected * 2]
        + [(None, 2001), ("Ben Hale", None)],
    )
    links_df = player_name_linkage(spark, source_dir)
    assert_rows_equal(
        links_df.select(
            "player_name", "season", "player_id", "match", "season_state", "total_pts"
        ),
        expected,
    )


def test_every_record_appears_once(spark, source_dir):
    records_sql = """
        SELECT player_name, season FROM player_seasons WHERE player_name IS NOT NULL AND season IS NOT NULL
        UNION SELECT player_name, current_season FROM players WHERE is_active"""
    assert_rows_equal(
        player_name_linkage(spark, source_dir).select("player_name", "season"),
        query(source_dir, records_sql),
    )


def test_linkage_precision_and_recall_on_sample_data(spark, samples):
    source_dir = str(samples / "sf0.01")
    name_match_sql = """
        SELECT DISTINCT r.player_name, player_id
        FROM (SELECT player_name FROM player_seasons UNION SELECT player_name FROM players) r
        JOIN game_details d ON lower(trim(nfc_normalize(r.player_name))) = lower(trim(nfc_normalize(d.player_name)))
        WHERE player_id IS NOT NULL"""
    expected_links = set(collect_sorted_rows(query(source_dir, name_match_sql)))
    actual_links = set(
        collect_sorted_rows(
            player_name_linkage(spark, source_dir)
            .select("player_name", "player_id")
            .dropna()
        )
    )
    assert actual_links <= expected_links
    assert len(actual_links) >= 0.99 * len(expected_links)
