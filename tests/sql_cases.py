"""Jobs whose results can be expressed in SQL, each paired with its reference query."""

from tallyhouse.plans import audits, rebuild
from tallyhouse.plans import sql as warehouse_sql
from tallyhouse.plans.films import actors, careers, history
from tallyhouse.plans.films import sql as films_sql
from tallyhouse.plans.league import (
    box_scores,
    games,
    player_careers,
    player_history,
    player_states,
    records,
    summary,
    summary_merge,
    teams,
)
from tallyhouse.plans.league import sql as league_sql
from tallyhouse.plans.web import (
    engagement,
    erasure,
    estimates,
    events,
    host_months,
    hosts,
    user_devices,
)
from tallyhouse.plans.web import sql as web_sql
from tallyhouse.streaming import actors as streaming_actors
from tallyhouse.streaming import box_scores as streaming_box_scores
from tallyhouse.streaming import datelists as streaming_datelists
from tallyhouse.streaming import players as streaming_players
from tallyhouse.streaming import sql as streaming_sql

SQL_CASES = [
    (audits.player_activity_reconcile, warehouse_sql.PLAYER_ACTIVITY_RECONCILE),
    (audits.player_seasons_key_violations, warehouse_sql.PLAYER_SEASONS_KEY_VIOLATIONS),
    (audits.players_snapshot_gaps, warehouse_sql.PLAYERS_SNAPSHOT_GAPS),
    (audits.scoring_class_violations, warehouse_sql.SCORING_CLASS_VIOLATIONS),
    (audits.source_orphan_keys, warehouse_sql.SOURCE_ORPHAN_KEYS),
    (actors.actor_year_rollup, films_sql.ACTOR_YEAR_ROLLUP),
    (actors.actors_cumulative_backfill, films_sql.ACTORS_CUMULATIVE_BACKFILL),
    (actors.actors_late_repair, films_sql.ACTORS_LATE_REPAIR),
    (actors.actors_yearly_load, films_sql.ACTORS_YEARLY_LOAD),
    (careers.actor_career_summary, films_sql.ACTOR_CAREER_SUMMARY),
    (careers.actor_name_conflicts, films_sql.ACTOR_NAME_CONFLICTS),
    (history.actors_scd_backfill, films_sql.ACTORS_SCD_BACKFILL),
    (history.actors_scd_increment, films_sql.ACTORS_SCD_INCREMENT),
    (history.actors_scd_restatement, films_sql.ACTORS_SCD_RESTATEMENT),
    (history.credits_point_in_time, films_sql.CREDITS_POINT_IN_TIME),
    (history.quality_class_transitions, films_sql.QUALITY_CLASS_TRANSITIONS),
    (box_scores.game_details_dedup, league_sql.LATEST_BOX_SCORES),
    (
        box_scores.game_details_duplicate_report,
        league_sql.GAME_DETAILS_DUPLICATE_REPORT,
    ),
    (box_scores.game_details_upsert, league_sql.LATEST_BOX_SCORES),
    (games.game_outcomes, league_sql.GAME_OUTCOMES),
    (player_careers.player_careers_backfill, league_sql.PLAYER_CAREERS_BACKFILL),
    (player_careers.player_careers_season_load, league_sql.PLAYER_CAREERS_SEASON_LOAD),
    (player_history.players_change_streaks, league_sql.PLAYERS_CHANGE_STREAKS),
    (player_history.players_scd_audit, league_sql.PLAYERS_SCD_AUDIT),
    (player_history.players_scd_backfill, league_sql.PLAYERS_SCD_BACKFILL),
    (player_history.players_scd_classify, league_sql.PLAYERS_SCD_CLASSIFY),
    (player_history.players_scd_increment, league_sql.PLAYERS_SCD_INCREMENT),
    (player_history.players_snapshot_fill, league_sql.PLAYERS_SNAPSHOT_FILL),
    (player_states.player_cohort_survival, league_sql.PLAYER_COHORT_SURVIVAL),
    (player_states.player_state_backfill, league_sql.PLAYER_STATE_BACKFILL),
    (player_states.player_state_crosscheck, league_sql.PLAYER_STATE_CROSSCHECK),
    (player_states.player_state_from_snapshots, league_sql.PLAYER_STATE_FROM_SNAPSHOTS),
    (player_states.player_state_season_load, league_sql.PLAYER_STATE_SEASON_LOAD),
    (records.approx_points_quantiles, league_sql.POINTS_QUANTILES),
    (records.player_scoring_streaks, league_sql.PLAYER_SCORING_STREAKS),
    (records.player_team_stints, league_sql.PLAYER_TEAM_STINTS),
    (records.season_top_scorers, league_sql.SEASON_TOP_SCORERS),
    (summary.leaderboard_player_season, league_sql.LEADERBOARD_PLAYER_SEASON),
    (summary.leaderboard_player_team, league_sql.LEADERBOARD_PLAYER_TEAM),
    (summary.leaderboard_team_wins, league_sql.LEADERBOARD_TEAM_WINS),
    (summary.points_wins_deduplicated, league_sql.POINTS_WINS_DEDUPLICATED),
    (summary.points_wins_rollup, league_sql.POINTS_WINS_ROLLUP),
    (summary_merge.points_wins_merge, league_sql.POINTS_WINS_MERGE),
    (teams.team_best_stretch, league_sql.TEAM_BEST_STRETCH),
    (rebuild.warehouse_rebuild, warehouse_sql.WAREHOUSE_REBUILD),
    (engagement.active_users_rolling, web_sql.ACTIVE_USERS_ROLLING),
    (engagement.user_activity_flags, web_sql.USER_ACTIVITY_FLAGS),
    (engagement.user_activity_streaks, web_sql.USER_ACTIVITY_STREAKS),
    (engagement.user_bitmask_daily_load, web_sql.USER_BITMASK_DAILY_LOAD),
    (engagement.user_bitmask_history, web_sql.USER_BITMASK_HISTORY),
    (engagement.user_cohort_retention, web_sql.USER_COHORT_RETENTION),
    (engagement.user_growth_accounting, web_sql.USER_GROWTH_ACCOUNTING),
    (estimates.approx_heavy_hitters, web_sql.HEAVY_HITTERS),
    (events.event_date_spine, web_sql.EVENT_DATE_SPINE),
    (events.event_lateness_profile, web_sql.EVENT_LATENESS_PROFILE),
    (events.web_events_ingest, web_sql.WEB_EVENTS_INGEST),
    (host_months.host_monthly_activity, web_sql.HOST_MONTHLY_ACTIVITY),
    (host_months.host_monthly_daily_load, web_sql.HOST_MONTHLY_DAILY_LOAD),
    (erasure.idle_user_erasure, web_sql.IDLE_USER_ERASURE),
    (hosts.host_silent_spells, web_sql.HOST_SILENT_SPELLS),
    (hosts.hosts_backfill, web_sql.HOSTS_BACKFILL),
    (hosts.hosts_daily_load, web_sql.HOSTS_DAILY_LOAD),
    (hosts.traffic_rollup, web_sql.TRAFFIC_ROLLUP),
    (user_devices.user_activity_matrix, web_sql.USER_ACTIVITY_MATRIX),
    (user_devices.user_daily_activity, web_sql.USER_DAILY_ACTIVITY),
    (user_devices.user_devices_backfill, web_sql.USER_DEVICES_BACKFILL),
    (user_devices.user_devices_catch_up, web_sql.USER_DEVICES_CATCH_UP),
    (user_devices.user_devices_daily_load, web_sql.USER_DEVICES_DAILY_LOAD),
    (user_devices.user_devices_datelist_int, web_sql.USER_DEVICES_DATELIST_INT),
    (user_devices.user_devices_late_repair, web_sql.USER_DEVICES_LATE_REPAIR),
    (streaming_actors.stream_actor_classes, streaming_sql.CURRENT_ACTOR_CLASSES),
    (streaming_box_scores.stream_team_totals, streaming_sql.TEAM_SEASON_TOTALS),
    (
        streaming_datelists.stream_hosts_cumulated,
        streaming_sql.PUBLISHED_HOST_SNAPSHOTS,
    ),
    (streaming_datelists.stream_user_devices, streaming_sql.CURRENT_USER_DEVICES),
    (streaming_players.stream_player_state, streaming_sql.CURRENT_PLAYER_STATES),
    (streaming_players.stream_players_scd, streaming_sql.PLAYER_CLASS_INTERVALS),
]
