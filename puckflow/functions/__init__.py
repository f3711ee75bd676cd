"""Reusable column expressions."""

from puckflow.functions.expressions import (
    POWER_PLAY_LABELS,
    SHORT_HANDED_LABELS,
    arr,
    goal_key,
    goal_type,
    is_label,
    iso_date,
    season_of_date,
    season_of_game,
    toi_form,
    toi_seconds,
    whole_number,
)

__all__ = [
    "POWER_PLAY_LABELS",
    "SHORT_HANDED_LABELS",
    "arr",
    "goal_key",
    "goal_type",
    "is_label",
    "iso_date",
    "season_of_date",
    "season_of_game",
    "toi_form",
    "toi_seconds",
    "whole_number",
]
