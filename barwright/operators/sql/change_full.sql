-- uses: change_refresh
SELECT * FROM change_refresh WHERE load_mode = 'initial'
