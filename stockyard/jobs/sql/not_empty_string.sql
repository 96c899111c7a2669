SELECT * FROM profiles WHERE trim(state, ' ') = ''
