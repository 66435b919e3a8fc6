-- reads: panel
SELECT date, surface, borehole FROM panel WHERE station = (SELECT min(station) FROM panel)
