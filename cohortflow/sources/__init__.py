"""Readers for the extract's inputs and the site's settings and code maps."""

from .site import SiteMaps, read_site_maps, settings_frame, site_settings
from .tables import Inputs, read_inputs, read_table

__all__ = [
    "Inputs",
    "SiteMaps",
    "read_inputs",
    "read_site_maps",
    "read_table",
    "settings_frame",
    "site_settings",
]
