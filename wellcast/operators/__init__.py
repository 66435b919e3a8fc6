"""DataFrame -> DataFrame operators over return lines and the monthly panel."""
