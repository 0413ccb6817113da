-- Once all case rows have arrived, the streamed panel is the built one.
-- uses: build_panel
SELECT * FROM build_panel
